"""Column-expression helpers: NULL-aware sums, safe ratios, rounding, names.

All helpers return plain ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum0(c: str | Column) -> Column:
    """Sum that ignores NULLs and yields 0 (not NULL) for an all-NULL group."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def sum_or_null(c: str | Column) -> Column:
    """Sum that ignores NULLs and stays NULL for an all-NULL group."""
    return F.sum(c)


def add0(*cols: str | Column) -> Column:
    """Row-wise sum in which a NULL term counts as 0."""
    terms = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0)) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI-safe, no division error)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n, F.when(d != 0, d))


def pct_diff(after: str | Column, before: str | Column) -> Column:
    """(after - before) / before x 100, NULL when before is 0."""
    a = F.col(after) if isinstance(after, str) else after
    b = F.col(before) if isinstance(before, str) else before
    return ratio(a - b, b) * F.lit(100.0)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Banker's rounding, the rounding used in the published report tables."""
    return F.bround(F.col(c) if isinstance(c, str) else c, digits)


def blank_to_null(c: str) -> Column:
    """Text cell that is empty or 'NA' after trimming becomes NULL (CSV missing values)."""
    col = F.col(c)
    return F.when(F.trim(col).isin("", "NA"), F.lit(None).cast("string")).otherwise(col).alias(c)


def snake_case(name: str) -> str:
    """Normalise a header to snake case: 'Scientific Name' -> 'scientific_name', '3A_Code' -> 'x3a_code'."""
    s = re.sub(r"([a-z])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    if s and s[0].isdigit():
        s = "x" + s
    return s


def snake_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case (metadata only, no data pass)."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def per_pollutant(template: str) -> list[Column]:
    """One SQL expression per pollutant from a template using {p} (parsed by Spark in one call each)."""
    from marinecarbon.schema import POLLUTANTS
    return [F.expr(template.format(p=p)) for p in POLLUTANTS]


def key_cond(left: DataFrame, right: DataFrame, keys: Iterable[str], null_safe: Iterable[str] = ()) -> Column:
    """Join condition over ``keys``; keys listed in ``null_safe`` match NULL to NULL."""
    ns = set(null_safe)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if k in ns else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond
