"""Multiset comparison of two result tables with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _sort_key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if v is None:
            out.append((1, ""))
        elif i in float_cols:
            out.append((0, f"{v:.4e}"))
        else:
            out.append((0, str(v)))
    return out


def frames_match(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6,
                 ignore: tuple[str, ...] = ()) -> str | None:
    """None when both tables hold the same rows (any order); else a description of the first difference.

    Columns in ``ignore`` (free-form text whose format is not fixed) are left out.
    """
    if ignore:
        got = got.drop(columns=[c for c in ignore if c in got.columns])
        want = want.drop(columns=[c for c in ignore if c in want.columns])
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    float_cols = {i for i, c in enumerate(got.columns)
                  if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(want[c])}
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False)]
    g.sort(key=lambda r: _sort_key(r, float_cols))
    w.sort(key=lambda r: _sort_key(r, float_cols))
    for a, b in zip(g, w):
        for i, (x, y) in enumerate(zip(a, b)):
            if x is None or y is None:
                if x is not None or y is not None:
                    return f"column {got.columns[i]}: {a} vs {b}"
            elif i in float_cols:
                if not math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=atol):
                    return f"column {got.columns[i]}: {a} vs {b}"
            elif x != y:
                return f"column {got.columns[i]}: {a} vs {b}"
    return None
