"""Readers and sinks, vessel flag reports, and the staged restartable run."""

from __future__ import annotations

import os
import tempfile

import pytest

from marinecarbon.operators import reports as R
from marinecarbon.plans import attribution, jobs
from marinecarbon.sources import tables as T


def test_csv_source_with_headers_and_missing_values(spark):
    d = tempfile.mkdtemp(prefix="mc-csv-")
    path = os.path.join(d, "area 57 catch.csv")
    with open(path, "w") as f:
        f.write("Year,Fishing Entity,Fishing Sector,End Use Type,Scientific Name,Common Name,"
                "Commercial Group,Tonnes\n2020,Entity 1,Industrial,Direct human consumption,Gadus,Cod,Cods,NA\n"
                "20x0,,Industrial,Direct human consumption,Gadus,Cod,Cods,1.5\n")
    df = T.read_source(spark, os.path.join(d, "*.csv"), "region_catch")
    rows = df.collect()
    assert [r.year for r in rows] == [2020, None]
    assert rows[0].tonnes is None and rows[1].fishing_entity is None
    assert rows[0].source_file.endswith("area 57 catch.csv")
    assert C_zone(spark, df) == [57, 57]


def C_zone(spark, df):
    from marinecarbon.operators.catch import zone_from_path
    return [r.z for r in df.select(zone_from_path().alias("z")).collect()]


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1, "A")], "un_code int, iso3_code string")
    with pytest.raises(T.SourceError):
        T.conform(df, "country_groups")


def test_emission_routing_and_pollutant_guard():
    roles = T.route_emission_files(["x/ais_2020.csv", "x/emissions_non_broadcasting.csv"])
    assert set(roles) == {"ais", "dark"}
    with pytest.raises(T.SourceError):
        T.route_emission_files(["x/ais_1.csv", "x/ais_2.csv"])
    with pytest.raises(T.SourceError):
        T.route_emission_files(["x/weather.csv"])
    with pytest.raises(T.SourceError):
        T.check_pollutant_columns(["emissions_co2_mt"], ["emissions_ch4_non_broadcasting_mt"])


def test_catch_files_routed_by_name_and_read_as_csv(spark):
    d = tempfile.mkdtemp(prefix="mc-catchcsv-")
    # Made-up rows in the three catch files, plus a file that is not read.
    files = {
        "Capture_Quantity.csv": "COUNTRY.UN_CODE,SPECIES.ALPHA_3_CODE,AREA.CODE,PERIOD,VALUE,STATUS\n"
                                "4,COD,27,2020,12.5,\n8,HER,21,2019,NA,E\n",
        "CL_FI_COUNTRY_GROUPS.csv": "UN_Code,ISO3_Code,Name_En,Continent_Group_En,Official_Name_En\n"
                                    "4,AFG,Afghanistan,Asia,\n8,ALB,Albania,Europe,Republic of Albania\n",
        "CL_FI_SPECIES_GROUPS.csv": "3A_Code,Taxonomic_Code,Identifier,Scientific_Name,Name_En,ISSCAAP_Group_En,"
                                    "Major_Group\nCOD,1,100,Gadus morhua,Cod,\"Cods, hakes\",PISCES\n",
        "CL_FI_SYMBOL.csv": "Symbol,Name_En\nE,estimate\n",
    }
    for name, text in files.items():
        with open(os.path.join(d, name), "w") as f:
            f.write(text)
    paths = [os.path.join(d, n) for n in files]
    src = T.read_catch_sources(spark, paths)
    assert set(src) == {"capture_quantity", "country_groups", "species_groups"}
    q = src["capture_quantity"].orderBy("country_un_code").collect()
    assert [(r.country_un_code, r.species_alpha_3_code, r.area_code, r.period, r.value) for r in q] == [
        (4, "COD", 27, 2020, 12.5), (8, "HER", 21, 2019, None)]
    assert src["species_groups"].first().x3a_code == "COD"
    with pytest.raises(T.SourceError):
        T.route_catch_files(paths[:2])


def test_emission_folder_routed_by_role(spark):
    from marinecarbon.schema import DARK_SOURCE_COLS, EMISSION_COLS
    d = tempfile.mkdtemp(prefix="mc-emfolder-")
    # Made-up monthly rows of both sources, as CSV downloads.
    ais_head = ["month", "flag", "vessel_class", "lon_bin", "lat_bin", "length_size_class_percentile",
                "fishing_activity", "hours", "kw_hours", *EMISSION_COLS]
    with open(os.path.join(d, "fishing_ais_emissions.csv"), "w") as f:
        f.write(",".join(ais_head) + "\n" + ",".join(["2020-03-01", "AAA", "trawlers", "4", "50", "2", "fishing",
                                                      "3.0", "90.0"] + ["1.5"] * 9) + "\n")
    with open(os.path.join(d, "fishing_non_broadcasting_emissions.csv"), "w") as f:
        f.write(",".join(["month", "lon_bin", "lat_bin", "length_size_class_percentile", *DARK_SOURCE_COLS]) + "\n"
                + ",".join(["2020-03-01", "4", "50", "NA"] + ["2.5"] * 9) + "\n")
    src = T.read_emission_folder(spark, d)
    assert src["ais"].first().emissions_co2_mt == 1.5 and src["ais"].first().lon_bin == 4
    assert src["dark"].first().length_size_class_percentile is None
    with open(os.path.join(d, "weather.csv"), "w") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(T.SourceError):
        T.read_emission_folder(spark, d)


VF = "ssvid bigint, flag string, top_visited_country_iso3 string, year int, emissions_co2_mt double"


def test_yearly_trend_percent_change(spark):
    a = spark.createDataFrame([(2016, 100.0, 50.0), (2017, 110.0, 0.0), (2018, 99.0, None), (2020, 120.0, 10.0)],
                              "year int, total_co2_mt double, total_tons_by_species double")
    t = {r.year: r for r in R.yearly_trend(a).collect()}
    assert t[2016].pct_change_emissions is None
    assert t[2017].pct_change_emissions == 10.0 and t[2017].emissions_per_catch is None
    assert t[2018].pct_change_catch is None          # previous year's catch was 0
    assert t[2020].pct_change_emissions == 21.0      # the previous year present is 2018


def test_staged_run_reuses_unchanged_stages(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="mc-run-"), "run")
    sources = {n: T.table_path(sf0001, n) for n in attribution.RAW_SOURCES}
    first = attribution.run_attribution(spark, sources, root)
    assert "attribution_primary" in first.recomputed
    again = attribution.run_attribution(spark, sources, root)
    assert again.recomputed == []
    # A stop after alloc_flag's table but before its marker: only that stage is redone.
    marker = os.path.join(root, "_stages", "alloc_flag")
    for f in os.listdir(marker):
        os.remove(os.path.join(marker, f))
    os.rmdir(marker)
    resumed = attribution.run_attribution(spark, sources, root)
    assert resumed.recomputed == ["alloc_flag"]
    got = spark.read.parquet(os.path.join(root, "attribution_primary"))
    want = jobs.attribution_primary(spark, sf0001)
    assert got.count() == want.count()
    cols = ["zone", "year", "flag", "species_identifier"]
    diff = got.select(*cols).exceptAll(want.select(*cols)).count()
    assert diff == 0
