"""Refresh of the stored zone-flag-year table by batches of emission rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marinecarbon.plans import jobs
from marinecarbon.plans.refresh import EmissionStore, apply_batch


def _rows(df) -> dict:
    return {(r.zone, r.flag, r.year): r.emissions_co2_mt for r in df.collect()}


def _counted(spark, df):
    """``df`` and a count of the rows read from it, however often that is."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row
    return spark.createDataFrame(df.rdd.map(seen), df.schema), read


def test_a_batch_is_read_once(spark, sf0001, tmp_path):
    store, shares = EmissionStore(spark, str(tmp_path)), jobs.coverage(spark, sf0001)
    sources = jobs.emissions_sources(spark, sf0001)
    (ais, ais_read), (dark, dark_read) = (_counted(spark, df) for df in sources)
    years = apply_batch(store, "all", ais, dark, shares)
    assert (ais_read.value, dark_read.value) == tuple(df.count() for df in sources)
    assert years == sorted({int(r.y) for df in sources for r in df.select(F.substring("month", 1, 4).alias("y")).distinct().collect()})
    assert _rows(store.table()) == pytest.approx(_rows(jobs.zone_flag_year(spark, sf0001)))


def test_repeated_rows_odd_months_and_empty_batches(spark, sf0001, tmp_path):
    store, shares = EmissionStore(spark, str(tmp_path)), jobs.coverage(spark, sf0001)
    ais, dark = jobs.emissions_sources(spark, sf0001)
    none = ais.limit(0), dark.limit(0)
    early, late = "month < '2020'", "month >= '2020'"
    apply_batch(store, "early", ais.filter(early), dark.filter(early), shares)
    odd = ais.limit(3).withColumn("month", F.lit("no month"))
    assert apply_batch(store, "odd", odd, none[1], shares) == []
    assert min(apply_batch(store, "late", ais.filter(late), dark.filter(late), shares)) == 2020
    whole = _rows(store.table())
    assert whole == pytest.approx(_rows(jobs.zone_flag_year(spark, sf0001)))

    assert apply_batch(store, "empty", *none, shares) == []
    assert apply_batch(store, "late", ais, dark, shares) == []  # its name is known
    assert _rows(store.table()) == whole

    # Rows that come again in another batch count again, and only their year is redone.
    again = dark.filter("month like '2021%'")
    assert apply_batch(store, "again", none[0], again, shares) == [2021]
    more = _rows(store.table())
    assert {k[1:] for k in more if more[k] != pytest.approx(whole[k])} == {("DARK", 2021)}
    assert all(v == pytest.approx(2 * whole[k]) for k, v in more.items() if k[1:] == ("DARK", 2021))
