"""Reference SQL (DuckDB) stating what the queries return, over views named after the raw tables.

Each statement is written from the definition of its query, independently of
the Spark code: shared stages are common-table expressions (emissions union,
pixel rollup, cell/zone overlay, zone totals, catch tables, allocations), and
each query's statement is a module constant ``<QUERY NAME>_SQL`` that
prepends the stages it reads. Tests run every statement in DuckDB over the
same tables and compare it with the Spark result of the query of that name.
"""

from __future__ import annotations

from marinecarbon.functions.projection import A, DEG, E, E2, K0
from marinecarbon.schema import (
    FISHING_CLASSES, FISHING_ZONES, POLLUTANTS, TARGET_MAJOR_GROUPS,
)

_ZONES = ", ".join(str(z) for z in FISHING_ZONES)
_CLASSES = ", ".join(f"'{c}'" for c in FISHING_CLASSES)
_MAJORS = ", ".join(f"'{g}'" for g in TARGET_MAJOR_GROUPS)


def _x(lon: str) -> str:
    return f"({A * K0 * DEG!r} * ({lon}))"


def _q(lat: str) -> str:
    s = f"sin(({lat}) * {DEG!r})"
    return (f"({1.0 - E2!r} * ({s} / (1.0 - {E2!r} * {s} * {s}) - {1.0 / (2.0 * E)!r} * "
            f"ln((1.0 - {E!r} * {s}) / (1.0 + {E!r} * {s}))))")


def _y(lat: str) -> str:
    return f"({A / (2.0 * K0)!r} * {_q(lat)})"


def _cell_area(lat_bin: str) -> str:
    return f"({A * A * DEG / 2.0!r} * ({_q(f'({lat_bin}) + 1.0')} - {_q(lat_bin)}))"


def _cols(fmt: str, sep: str = ", ") -> str:
    return sep.join(fmt.format(p=p) for p in POLLUTANTS)


# ------------------------------------------------------------------ shared stages (name -> (deps, body))

STAGES: dict[str, tuple[tuple[str, ...], str]] = {}


def _stage(name: str, deps: tuple[str, ...], body: str) -> None:
    STAGES[name] = (deps, body)


_stage("emissions_union", (), f"""
SELECT strftime(try_strptime(month, '%Y-%m-%d'), '%Y-%m') AS year_month, coalesce(flag, 'UNK') AS flag,
       vessel_class, lon_bin, lat_bin, length_size_class_percentile, fishing_activity, hours, kw_hours,
       {_cols('emissions_{p}_mt')}
FROM ais_emissions WHERE vessel_class IN ({_CLASSES})
UNION ALL
SELECT strftime(try_strptime(month, '%Y-%m-%d'), '%Y-%m'), 'DARK', NULL, lon_bin, lat_bin,
       length_size_class_percentile, NULL, NULL, NULL,
       {_cols('emissions_{p}_non_broadcasting_mt')}
FROM dark_emissions""")

_stage("pixel_year_flag", ("emissions_union",), f"""
SELECT lon_bin, lat_bin, TRY_CAST(substr(year_month, 1, 4) AS INTEGER) AS year, flag,
       {_cols('coalesce(sum(emissions_{p}_mt), 0.0) AS emissions_{p}_mt')}
FROM emissions_union WHERE TRY_CAST(substr(year_month, 1, 4) AS INTEGER) > 2015
GROUP BY lon_bin, lat_bin, TRY_CAST(substr(year_month, 1, 4) AS INTEGER), flag""")

_stage("rv", (), f"""
SELECT zone, part_id, ring_id, seq, lon, lat, {_x('lon')} AS x, {_y('lat')} AS y,
       lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2,
       lead({_x('lon')}) OVER w AS x2, lead({_y('lat')}) OVER w AS y2
FROM (SELECT DISTINCT zone, part_id, ring_id, seq, lon, lat FROM zone_vertices)
WINDOW w AS (PARTITION BY zone, part_id, ring_id ORDER BY seq)""")

_stage("rings", ("rv",), """
SELECT zone, part_id, ring_id, n_vertices, closed, area_m2, ring_int, min_lat,
       CASE WHEN n_vertices < 4 THEN 'too_few_vertices' WHEN NOT closed THEN 'open_ring'
            WHEN area_m2 <= 1e-6 THEN 'zero_area' WHEN max_dlon > 180 THEN 'antimeridian' END AS reason
FROM (
  SELECT r.zone, r.part_id, r.ring_id, count(*) AS n_vertices,
         (arg_min(r.lon, r.seq) = arg_max(r.lon, r.seq) AND arg_min(r.lat, r.seq) = arg_max(r.lat, r.seq)) AS closed,
         abs(sum((r.x - f.x0) * (coalesce(r.y2, f.y0) - f.y0) - (coalesce(r.x2, f.x0) - f.x0) * (r.y - f.y0))) / 2
           AS area_m2,
         coalesce(sum((r.x2 - r.x) * (r.y + r.y2) / 2), 0.0) AS ring_int,
         min(r.lat) AS min_lat, coalesce(max(abs(r.lon2 - r.lon)), 0.0) AS max_dlon
  FROM rv r JOIN (SELECT zone, part_id, ring_id, arg_min(x, seq) AS x0, arg_min(y, seq) AS y0
                  FROM rv GROUP BY ALL) f USING (zone, part_id, ring_id)
  GROUP BY r.zone, r.part_id, r.ring_id)""")

_stage("counted_rings", ("rings",), """
SELECT * FROM rings
QUALIFY reason IS NULL AND bool_or(ring_id = 0 AND reason IS NULL) OVER (PARTITION BY zone, part_id)""")

_stage("cov_edges", ("rv", "counted_rings"), f"""
SELECT e.zone, e.lon, e.lat, e.lon2, e.lat2, e.x, e.y, e.x2, e.y2,
       sign(g.ring_int) * CASE WHEN e.ring_id = 0 THEN 1.0 ELSE -1.0 END AS fct,
       CAST(floor(g.min_lat) AS BIGINT) AS row0,
       unnest(range(CAST(floor(least(e.lon, e.lon2)) AS BIGINT), CAST(ceil(greatest(e.lon, e.lon2)) AS BIGINT)))
         AS lon_bin
FROM rv e JOIN counted_rings g USING (zone, part_id, ring_id)
WHERE e.lon2 IS NOT NULL AND e.lon <> e.lon2 AND e.zone IN ({_ZONES})""")

_stage("cov_pieces", ("cov_edges",), f"""
SELECT zone, lon_bin, fct, dir, lo, hi,
       y + (y2 - y) / (x2 - x) * (lo - x) AS ylo, y + (y2 - y) / (x2 - x) * (hi - x) AS yhi,
       unnest(range(row0, top + 1)) AS lat_bin
FROM (SELECT *, sign(x2 - x) AS dir,
             greatest(least(x, x2), {_x('lon_bin')}) AS lo, least(greatest(x, x2), {_x('lon_bin + 1')}) AS hi,
             CAST(ceil(greatest(lat, lat2)) AS BIGINT) - 1 AS top
      FROM cov_edges)
WHERE hi > lo AND top >= row0""")

_stage("cov_upright", ("rv", "counted_rings"), f"""
SELECT zone, CAST(floor(lon) AS BIGINT) AS lon_bin,
       unnest(range(CAST(floor(least(lat, lat2)) AS BIGINT), CAST(ceil(greatest(lat, lat2)) AS BIGINT))) AS lat_bin
FROM rv SEMI JOIN counted_rings USING (zone, part_id, ring_id)
WHERE lon = lon2 AND lon <> floor(lon) AND zone IN ({_ZONES})""")

_stage("coverage", ("cov_pieces", "cov_upright"), f"""
SELECT CAST(lon_bin AS INTEGER) AS lon_bin, CAST(lat_bin AS INTEGER) AS lat_bin, zone, area_m2,
       area_m2 / sum(area_m2) OVER (PARTITION BY lon_bin, lat_bin) AS share
FROM (
  SELECT lon_bin, lat_bin, zone, sum(term) AS area_m2, bool_or(entered) AS entered
  FROM (
   SELECT lon_bin, lat_bin, zone, 0.0 AS term, true AS entered FROM cov_upright
   UNION ALL
   SELECT lon_bin, lat_bin, zone, dir * (hi - lo) * mh * fct, w > ya + 1e-6 AND u < yb - 1e-6 FROM (
    SELECT *, CASE WHEN w - u > 1e-9 * (yb - ya)
                   THEN ((b1 - a1) * ((a1 + b1) / 2 - ya) + (greatest(w, yb) - greatest(u, yb)) * (yb - ya)) / (w - u)
                   ELSE least(greatest((u + w) / 2, ya), yb) - ya END AS mh
    FROM (
      SELECT *, least(greatest(u, ya), yb) AS a1, least(greatest(w, ya), yb) AS b1
      FROM (SELECT *, least(ylo, yhi) AS u, greatest(ylo, yhi) AS w,
                   {_y('lat_bin')} AS ya, {_y('lat_bin + 1')} AS yb FROM cov_pieces))))
  GROUP BY lon_bin, lat_bin, zone)
WHERE area_m2 > CASE WHEN entered THEN 0 ELSE {_cell_area('lat_bin')} / 2 END""")

_stage("cells", ("pixel_year_flag",), "SELECT DISTINCT lon_bin, lat_bin FROM pixel_year_flag")

_stage("cell_zone_area", ("coverage", "cells"), """
SELECT c.lon_bin, c.lat_bin, c.zone, c.area_m2, c.share FROM coverage c JOIN cells USING (lon_bin, lat_bin)""")

_stage("zone_flag_year", ("pixel_year_flag", "coverage"), f"""
SELECT s.zone, p.flag, p.year, {_cols('sum(p.emissions_{p}_mt * s.share) AS emissions_{p}_mt')}
FROM pixel_year_flag p JOIN coverage s USING (lon_bin, lat_bin)
GROUP BY s.zone, p.flag, p.year""")

_stage("species_kept", (), f"""
SELECT x3a_code, identifier, scientific_name, isscaap_group_en, major_group FROM species_groups
WHERE major_group IN ({_MAJORS}) AND isscaap_group_en IS NOT NULL
  AND NOT contains(lower(isscaap_group_en), 'freshwater') AND isscaap_group_en NOT IN ('Corals', 'River eels')""")

_stage("catch_clean", ("species_kept",), f"""
SELECT zone, year, flag, coalesce(species_identifier, 1000000) AS species_identifier, catch_tons FROM (
  SELECT q.area_code AS zone, q.period AS year, c.iso3_code AS flag, s.identifier AS species_identifier,
         coalesce(sum(q.value), 0.0) AS catch_tons
  FROM capture_quantity q LEFT JOIN country_groups c ON q.country_un_code = c.un_code
  LEFT JOIN species_kept s ON q.species_alpha_3_code = s.x3a_code
  WHERE q.period > 2015 AND q.area_code IN ({_ZONES})
  GROUP BY ALL)
WHERE catch_tons <> 0""")

_stage("flag_lookup", (), """
SELECT sau_name AS entity, min(iso3_code) AS lflag FROM flag_key WHERE sau_name IS NOT NULL GROUP BY sau_name""")

_stage("alt_catch_clean", ("flag_lookup",), """
SELECT TRY_CAST(nullif(regexp_extract(source_file, '^.*?area (\\d*)', 1), '') AS INTEGER) AS zone, year,
       k.lflag AS flag, scientific_name AS species, common_name, commercial_group,
       coalesce(sum(tonnes), 0.0) AS alt_catch_tons
FROM region_catch r LEFT JOIN flag_lookup k ON r.fishing_entity = k.entity
WHERE year > 2015 AND fishing_sector = 'Industrial' AND end_use_type = 'Direct human consumption'
GROUP BY ALL""")


def _pool_sql(catch: str, sp: str, tons: str, keep_orphans: bool = True, n2o_parity: bool = False) -> str:
    pool_cols = _cols("d.emissions_{p}_mt AS pool_{p}")
    dist = _cols(f"c.{tons} / nullif(t.tot, 0) * pl.pool_{{p}} AS dist_non_broad_{{p}}_mt")
    body = f"""
SELECT c.zone, c.year, c.flag, c.{sp}, c.{tons} AS total_tons_by_species, {dist}
FROM {catch} c JOIN (SELECT zone, year, sum({tons}) AS tot FROM {catch} GROUP BY ALL) t USING (zone, year)
LEFT JOIN (SELECT zone, year, {pool_cols} FROM zone_flag_year d WHERE flag = 'DARK') pl USING (zone, year)"""
    if keep_orphans:
        orphan = ", ".join(f"pool_{'ch4' if (n2o_parity and p == 'n2o') else p} AS dist_non_broad_{p}_mt"
                           for p in POLLUTANTS)
        body += f"""
UNION ALL
SELECT zone, year, NULL, NULL, NULL, {orphan}
FROM (SELECT zone, year, {pool_cols} FROM zone_flag_year d WHERE flag = 'DARK') pl
WHERE NOT EXISTS (SELECT 1 FROM {catch} c WHERE c.zone = pl.zone AND c.year = pl.year)"""
    return body


def _own_sql(catch: str, sp: str, tons: str) -> str:
    own_cols = _cols("e.emissions_{p}_mt AS own_{p}")
    return f"""
SELECT c.zone, c.year, c.flag, c.{sp}, {_cols(f'c.{tons} / nullif(t.tot, 0) * o.own_{{p}} AS dist_broad_{{p}}_mt')}
FROM {catch} c
JOIN (SELECT zone, year, flag, sum({tons}) AS tot FROM {catch} GROUP BY ALL) t
  ON c.zone = t.zone AND c.year = t.year AND c.flag IS NOT DISTINCT FROM t.flag
LEFT JOIN (SELECT zone, year, flag, {own_cols} FROM zone_flag_year e WHERE flag <> 'DARK') o
  ON c.zone = o.zone AND c.year = o.year AND c.flag IS NOT DISTINCT FROM o.flag
UNION ALL
SELECT o.zone, o.year, o.flag, NULL, {_cols('o.own_{p}')}
FROM (SELECT zone, year, flag, {own_cols} FROM zone_flag_year e WHERE flag <> 'DARK') o
WHERE NOT EXISTS (SELECT 1 FROM {catch} c WHERE c.zone = o.zone AND c.year = o.year
                  AND c.flag IS NOT DISTINCT FROM o.flag)"""


def _combined_sql(own: str, pool: str, sp: str, sentinel: str | None) -> str:
    species = f"coalesce(coalesce(o.{sp}, p.{sp}), {sentinel})" if sentinel else f"coalesce(o.{sp}, p.{sp})"
    return f"""
SELECT coalesce(o.zone, p.zone) AS zone, coalesce(o.year, p.year) AS year, coalesce(o.flag, p.flag) AS flag,
       {species} AS {sp}, p.total_tons_by_species,
       {_cols('coalesce(o.dist_broad_{p}_mt, 0) + coalesce(p.dist_non_broad_{p}_mt, 0) AS total_{p}_mt')}
FROM {own} o FULL OUTER JOIN {pool} p
  ON o.zone = p.zone AND o.year = p.year AND o.flag IS NOT DISTINCT FROM p.flag
 AND o.{sp} IS NOT DISTINCT FROM p.{sp}"""


_stage("alloc_pool", ("catch_clean", "zone_flag_year"), _pool_sql("catch_clean", "species_identifier", "catch_tons"))
_stage("alloc_flag", ("catch_clean", "zone_flag_year"), _own_sql("catch_clean", "species_identifier", "catch_tons"))
_stage("combined_allocation", ("alloc_pool", "alloc_flag"),
       _combined_sql("alloc_flag", "alloc_pool", "species_identifier", "99999999"))
_stage("attribution_primary", ("combined_allocation",), f"""
SELECT a.zone, a.year, a.flag, k.name_en, k.scientific_name, k.major_group, k.isscaap_group, k.isscaap,
       a.species_identifier, a.total_tons_by_species, {_cols('a.total_{p}_mt')}
FROM combined_allocation a LEFT JOIN species_key k ON a.species_identifier = k.identifier""")
_stage("alt_catch", ("alt_catch_clean",), """
SELECT zone, year, flag, species, sum(alt_catch_tons) AS alt_catch_tons FROM alt_catch_clean
GROUP BY ALL HAVING sum(alt_catch_tons) > 0""")
_stage("alt_pool", ("alt_catch", "zone_flag_year"), _pool_sql("alt_catch", "species", "alt_catch_tons"))
_stage("alt_own", ("alt_catch", "zone_flag_year"), _own_sql("alt_catch", "species", "alt_catch_tons"))
_stage("attribution_alt", ("alt_pool", "alt_own"), _combined_sql("alt_own", "alt_pool", "species", None))
_stage("vf", (), """
SELECT ssvid, flag, top_visited_country_iso3, year, emissions_co2_mt,
       coalesce(top_visited_country_iso3, flag) AS home, flag = coalesce(top_visited_country_iso3, flag) AS match
FROM vessel_flags""")


def _with(deps: tuple[str, ...]) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in STAGES[n][0]:
            visit(d)
        order.append(n)

    for d in deps:
        visit(d)
    if not order:
        return ""
    return "WITH " + ",\n".join(f"{n} AS ({STAGES[n][1]}\n)" for n in order) + "\n"


def _statement(deps: tuple[str, ...], select: str) -> str:
    """A whole statement: the shared stages ``select`` reads, as common-table expressions, then ``select``."""
    return _with(deps) + select.strip()


def _mismatch(key: str, pct: str) -> str:
    return f"""
SELECT g.{key}, g.vessels, g.emissions, t.total_emissions,
       round_even(100.0 * g.emissions / nullif(t.total_emissions, 0), 1) AS {pct}
FROM (SELECT {key}, match, count(*) AS vessels, coalesce(sum(emissions_co2_mt), 0.0) AS emissions
      FROM vf GROUP BY ALL) g
JOIN (SELECT {key}, coalesce(sum(emissions_co2_mt), 0.0) AS total_emissions FROM vf GROUP BY ALL) t
  ON g.{key} IS NOT DISTINCT FROM t.{key}
WHERE g.match = false"""


def _top10(key: str, pct: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY emissions DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank, {key},
       total_emissions, {pct}
FROM ({_mismatch(key, pct)}) ORDER BY emissions DESC, {key} ASC NULLS LAST LIMIT 10"""


def _conservation_sql(pool: str, combined: str) -> str:
    """Totals before and after each allocation stage per zone and pollutant, from the named stages."""
    return f"""
SELECT chk AS "check", zone, pollutant, before, after, 100.0 * (after - before) / nullif(before, 0) AS pct_diff,
       CASE WHEN before = 0 THEN 'empty' WHEN abs(100.0 * (after - before) / before) > 0.001 THEN 'fail'
            ELSE 'ok' END AS status
FROM (
  SELECT k.chk, z.zone, z.pollutant,
         CASE WHEN k.chk = 'pool' THEN zd.dark ELSE z.alls END AS before,
         coalesce(CASE WHEN k.chk = 'pool' THEN pa.v ELSE ca.v END, 0.0) AS after
  FROM (UNPIVOT (SELECT zone, {_cols("coalesce(sum(CASE WHEN flag = 'DARK' THEN emissions_{p}_mt END), 0.0) AS {p}")}
                 FROM zone_flag_year GROUP BY zone) ON {", ".join(POLLUTANTS)} INTO NAME pollutant VALUE dark) zd
  JOIN (UNPIVOT (SELECT zone, {_cols("coalesce(sum(emissions_{p}_mt), 0.0) AS {p}")} FROM zone_flag_year
                 GROUP BY zone) ON {", ".join(POLLUTANTS)} INTO NAME pollutant VALUE alls) z USING (zone, pollutant)
  CROSS JOIN (VALUES ('pool'), ('combined'), ('zone')) k(chk)
  LEFT JOIN (UNPIVOT (SELECT zone, {_cols("coalesce(sum(dist_non_broad_{p}_mt), 0.0) AS {p}")} FROM {pool}
                      GROUP BY zone) ON {", ".join(POLLUTANTS)} INTO NAME pollutant VALUE v) pa
    USING (zone, pollutant)
  LEFT JOIN (UNPIVOT (SELECT zone, {_cols("coalesce(sum(total_{p}_mt), 0.0) AS {p}")} FROM {combined}
                      GROUP BY zone) ON {", ".join(POLLUTANTS)} INTO NAME pollutant VALUE v) ca
    USING (zone, pollutant))"""


# ------------------------------------------------------------------ one statement per query

EMISSIONS_UNION_SQL = _statement(("emissions_union",), "SELECT * FROM emissions_union")

PIXEL_YEAR_FLAG_SQL = _statement(("pixel_year_flag",), "SELECT * FROM pixel_year_flag")

CATCH_SPECIES_FILTER_SQL = _statement(("species_kept",), "SELECT * FROM species_kept")

CATCH_CLEAN_SQL = _statement(("catch_clean",), "SELECT * FROM catch_clean")

ALT_CATCH_CLEAN_SQL = _statement(("alt_catch_clean",), "SELECT * FROM alt_catch_clean")

ZONE_EDGES_SQL = _statement(("rv",), """
SELECT zone, part_id, ring_id, seq, lon AS lon1, lat AS lat1, lon2, lat2, x AS x1, y AS y1, x2, y2
FROM rv WHERE lon2 IS NOT NULL""")

ZONE_RING_AUDIT_SQL = _statement(("rings",), """
SELECT zone, part_id, ring_id, n_vertices, closed, area_m2, reason IS NULL AS valid, reason FROM rings""")

ZONE_AREA_SQL = _statement(("counted_rings",), """
SELECT zone, sum(CASE WHEN ring_id = 0 THEN area_m2 ELSE -area_m2 END) AS area_m2
FROM counted_rings GROUP BY zone""")

CELL_ZONE_AREA_SQL = _statement(("cell_zone_area",), "SELECT lon_bin, lat_bin, zone, area_m2 FROM cell_zone_area")

AREA_SHARE_SQL = _statement(("cell_zone_area",), "SELECT lon_bin, lat_bin, zone, area_m2, share FROM cell_zone_area")

AREA_SHARE_FIXED_SQL = _statement(("cell_zone_area",), f"""
SELECT lon_bin, lat_bin, zone, area_m2 / {_cell_area('lat_bin')} AS share FROM cell_zone_area""")

CELL_AREA_SQL = _statement(("cells",), f"SELECT lon_bin, lat_bin, {_cell_area('lat_bin')} AS area_m2 FROM cells")

ZONE_FLAG_YEAR_SQL = _statement(("zone_flag_year",), "SELECT * FROM zone_flag_year")

DASHBOARD_CELLS_SQL = _statement(("pixel_year_flag", "coverage"), """
SELECT p.lon_bin, p.lat_bin, p.flag, p.year, c.zone, p.emissions_co2_mt
FROM pixel_year_flag p JOIN coverage c USING (lon_bin, lat_bin)""")

CELL_AREA_SUMMARY_SQL = _statement(("cell_zone_area",), """
SELECT lon_bin, lat_bin, count(*) AS number_areas,
       (SELECT string_agg(printf('%.6f', a), ', ' ORDER BY a) FROM unnest(list_distinct(list(area_m2))) AS t(a))
         AS unique_areas,
       list_sum(list_distinct(list(area_m2))) AS total_unique_area
FROM cell_zone_area GROUP BY lon_bin, lat_bin""")

MULTI_ZONE_CELLS_SQL = _statement(("cell_zone_area",), """
SELECT lon_bin, lat_bin, CAST(count(DISTINCT zone) AS INTEGER) AS n_zones,
       string_agg(CAST(zone AS VARCHAR), ', ' ORDER BY zone) AS zones
FROM cell_zone_area GROUP BY lon_bin, lat_bin HAVING count(DISTINCT zone) >= 2""")

GRID_EXTENT_SQL = _statement(("pixel_year_flag",), """
SELECT min(lon_bin) AS min_lon, max(lon_bin) AS max_lon, min(lat_bin) AS min_lat, max(lat_bin) AS max_lat,
       CAST(max(lon_bin) - min(lon_bin) + 1 AS INTEGER) AS ncol, CAST(max(lat_bin) - min(lat_bin) + 1 AS INTEGER) AS nrow
FROM pixel_year_flag""")

GRID_ASSIGN_SQL = _statement(("pixel_year_flag",), """
SELECT CAST((p.lat_bin - e.y0) AS BIGINT) * e.ncol + (p.lon_bin - e.x0) + 1 AS grid_id, p.*
FROM pixel_year_flag p,
     (SELECT min(lon_bin) AS x0, min(lat_bin) AS y0, max(lon_bin) - min(lon_bin) + 1 AS ncol FROM pixel_year_flag) e""")

GRID_ASSIGN_CLOSED_SQL = _statement(("pixel_year_flag",), """
SELECT CAST((p.lat_bin - o.dy - e.y0) AS BIGINT) * e.ncol + (p.lon_bin - o.dx - e.x0) + 1 AS grid_id, p.*
FROM pixel_year_flag p,
     (SELECT min(lon_bin) AS x0, min(lat_bin) AS y0, max(lon_bin) - min(lon_bin) + 1 AS ncol,
             max(lat_bin) - min(lat_bin) + 1 AS nrow FROM pixel_year_flag) e,
     (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) o(dx, dy)
WHERE p.lon_bin - o.dx - e.x0 BETWEEN 0 AND e.ncol - 1 AND p.lat_bin - o.dy - e.y0 BETWEEN 0 AND e.nrow - 1""")

GRID_CELLS_SQL = _statement(("pixel_year_flag", "cells"), """
SELECT CAST(cy AS BIGINT) * ncol + cx + 1 AS grid_id, CAST(cx AS INTEGER) AS cell_x, CAST(cy AS INTEGER) AS cell_y,
       CAST(x0 + cx AS INTEGER) AS lon0, CAST(y0 + cy AS INTEGER) AS lat0,
       EXISTS (SELECT 1 FROM cells c WHERE c.lon_bin = x0 + cx AND c.lat_bin = y0 + cy) AS has_emissions
FROM (SELECT min(lon_bin) AS x0, min(lat_bin) AS y0, max(lon_bin) - min(lon_bin) + 1 AS ncol,
             max(lat_bin) - min(lat_bin) + 1 AS nrow FROM pixel_year_flag) e,
     range(0, ncol) AS tx(cx), range(0, nrow) AS ty(cy)""")

ZONE_FLAG_YEAR_CLOSED_SQL = _statement(("pixel_year_flag", "coverage"), f"""
SELECT c.zone, p.flag, p.year, {_cols('sum(p.emissions_{p}_mt * c.share) AS emissions_{p}_mt')}
FROM pixel_year_flag p,
     (SELECT min(lon_bin) AS x0, min(lat_bin) AS y0, max(lon_bin) - min(lon_bin) + 1 AS ncol,
             max(lat_bin) - min(lat_bin) + 1 AS nrow FROM pixel_year_flag) e,
     (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) o(dx, dy), coverage c
WHERE p.lon_bin - o.dx - e.x0 BETWEEN 0 AND e.ncol - 1 AND p.lat_bin - o.dy - e.y0 BETWEEN 0 AND e.nrow - 1
  AND c.lon_bin = p.lon_bin - o.dx AND c.lat_bin = p.lat_bin - o.dy
GROUP BY c.zone, p.flag, p.year""")

POINT_IN_ZONE_SQL = _statement(("cells", "rv", "rings"), """
SELECT p.lon_bin, p.lat_bin, min(z.zone) AS zone, CAST(count(DISTINCT z.zone) AS INTEGER) AS n_zones
FROM cells p LEFT JOIN (
  SELECT lon_bin, lat_bin, zone FROM (
    SELECT c.lon_bin, c.lat_bin, e.zone, e.part_id,
           bool_or(e.ring_id = 0 AND e.odd) AS in_shell, bool_or(e.ring_id > 0 AND e.odd) AS in_hole
    FROM cells c JOIN (
      SELECT r.zone, r.part_id, r.ring_id, pc.lon_bin, pc.lat_bin, count(*) % 2 = 1 AS odd
      FROM rv r JOIN rings g USING (zone, part_id, ring_id), cells pc
      WHERE g.reason IS NULL AND r.lon2 IS NOT NULL
        AND ((r.lat > pc.lat_bin + 0.5) <> (r.lat2 > pc.lat_bin + 0.5))
        AND pc.lon_bin + 0.5 < r.lon + (pc.lat_bin + 0.5 - r.lat) * (r.lon2 - r.lon) / (r.lat2 - r.lat)
      GROUP BY ALL) e USING (lon_bin, lat_bin)
    GROUP BY ALL)
  WHERE in_shell AND NOT in_hole) z USING (lon_bin, lat_bin)
GROUP BY p.lon_bin, p.lat_bin""")

ALLOC_POOL_SQL = _statement(("alloc_pool",), "SELECT * FROM alloc_pool")

ALLOC_POOL_DROP_SQL = _statement(("catch_clean", "zone_flag_year"), _pool_sql(
        "(SELECT * FROM catch_clean WHERE year <= 2022)", "species_identifier", "catch_tons", keep_orphans=False))

ALLOC_FLAG_SQL = _statement(("alloc_flag",), "SELECT * FROM alloc_flag")

COMBINED_ALLOCATION_SQL = _statement(("combined_allocation",), "SELECT * FROM combined_allocation")

ATTRIBUTION_PRIMARY_SQL = _statement(("attribution_primary",), "SELECT * FROM attribution_primary")

ATTRIBUTION_ALT_SQL = _statement(("attribution_alt",), "SELECT * FROM attribution_alt")

CONSERVATION_AUDIT_SQL = _statement(("zone_flag_year", "alloc_pool", "combined_allocation"),
                                    _conservation_sql("alloc_pool", "combined_allocation"))

ALT_ATTRIBUTION_AUDIT_SQL = _statement(("zone_flag_year", "alt_pool", "attribution_alt"),
                                       _conservation_sql("alt_pool", "attribution_alt"))

DARK_POOL_BY_ZONE_YEAR_SQL = _statement(("zone_flag_year", "alloc_pool"), """
SELECT d.zone, d.year, d.emissions_co2_mt AS pool_co2_mt, coalesce(a.allocated, 0.0) AS allocated_co2_mt,
       coalesce(a.tons, 0.0) AS catch_tons, coalesce(a.n, 0) AS catch_rows,
       coalesce(a.allocated, 0.0) / nullif(d.emissions_co2_mt, 0) AS share_found
FROM zone_flag_year d LEFT JOIN (
  SELECT zone, year, sum(CASE WHEN total_tons_by_species IS NOT NULL THEN dist_non_broad_co2_mt END) AS allocated,
         sum(total_tons_by_species) AS tons, count(total_tons_by_species) AS n
  FROM alloc_pool GROUP BY zone, year) a USING (zone, year)
WHERE d.flag = 'DARK'""")

FLAG_SHARE_GAP_SQL = _statement(("attribution_primary",), """
SELECT zone, year, flag, co2_mt, catch_tons, co2_share, catch_share, co2_share - catch_share AS share_gap
FROM (SELECT zone, year, flag, co2_mt, catch_tons,
             co2_mt / nullif(sum(co2_mt) OVER (PARTITION BY zone, year), 0) AS co2_share,
             catch_tons / nullif(sum(catch_tons) OVER (PARTITION BY zone, year), 0) AS catch_share
      FROM (SELECT zone, year, flag, coalesce(sum(total_co2_mt), 0.0) AS co2_mt,
                   coalesce(sum(total_tons_by_species), 0.0) AS catch_tons
            FROM attribution_primary GROUP BY zone, year, flag))""")

CATCH_JOINED_SQL = _statement((), """
SELECT q.country_un_code, q.species_alpha_3_code, q.area_code, q.period, q.value, c.iso3_code,
       c.name_en AS country_name, c.continent_group_en, s.identifier, s.scientific_name, s.isscaap_group_en,
       s.major_group
FROM capture_quantity q LEFT JOIN country_groups c ON q.country_un_code = c.un_code
LEFT JOIN species_groups s ON q.species_alpha_3_code = s.x3a_code""")

ALT_CATCH_FLAGS_SQL = _statement(("flag_lookup",), """
SELECT r.fishing_entity, k.lflag AS flag, k.entity IS NOT NULL AS matched, count(*) AS rows,
       coalesce(sum(r.tonnes), 0.0) AS tonnes
FROM region_catch r LEFT JOIN flag_lookup k ON r.fishing_entity = k.entity GROUP BY ALL""")

PATH_ZONE_EXTRACT_SQL = _statement((), """
SELECT source_file, TRY_CAST(nullif(regexp_extract(source_file, '^.*?area (\\d*)', 1), '') AS INTEGER) AS zone,
       count(*) AS rows
FROM region_catch GROUP BY source_file""")

VALUE_COUNTS_SQL = _statement((), """
SELECT flag, species_alpha_3_code, n,
       row_number() OVER (ORDER BY n DESC, flag ASC NULLS LAST, species_alpha_3_code ASC NULLS LAST) AS rank
FROM (SELECT c.iso3_code AS flag, q.species_alpha_3_code, count(*) AS n
      FROM capture_quantity q LEFT JOIN country_groups c ON q.country_un_code = c.un_code GROUP BY ALL)""")

SPECIES_PER_FLAG_SQL = _statement(("catch_clean",), """
SELECT flag, count(DISTINCT species_identifier) AS n_species, coalesce(sum(catch_tons), 0.0) AS catch_tons
FROM catch_clean GROUP BY flag""")

MONTHLY_TO_YEAR_SQL = _statement((), """
SELECT 'ais' AS source, month, CAST(try_strptime(month, '%Y-%m-%d') AS DATE) AS month_date,
       strftime(try_strptime(month, '%Y-%m-%d'), '%Y-%m') AS year_month,
       CAST(year(try_strptime(month, '%Y-%m-%d')) AS INTEGER) AS year FROM ais_emissions
UNION ALL
SELECT 'dark', month, CAST(try_strptime(month, '%Y-%m-%d') AS DATE), strftime(try_strptime(month, '%Y-%m-%d'), '%Y-%m'),
       CAST(year(try_strptime(month, '%Y-%m-%d')) AS INTEGER) FROM dark_emissions""")

EMISSIONS_TOTALS_AUDIT_SQL = _statement(("emissions_union",), f"""
SELECT i.source, i.pollutant, i.rows_in, coalesce(o.rows_out, 0) AS rows_out, i.total_in, o.total_out,
       (i.rows_in = coalesce(o.rows_out, 0)
        AND ((i.total_in IS NULL AND o.total_out IS NULL)
             OR abs(i.total_in - o.total_out) <= 1e-9 * greatest(abs(i.total_in), 1.0))) IS TRUE AS ok
FROM (UNPIVOT (SELECT 'ais' AS source, count(*) AS rows_in, {_cols('sum(emissions_{p}_mt) AS {p}')}
               FROM ais_emissions WHERE vessel_class IN ({_CLASSES})
               UNION ALL
               SELECT 'dark', count(*), {_cols('sum(emissions_{p}_non_broadcasting_mt)')} FROM dark_emissions)
      ON {", ".join(POLLUTANTS)} INTO NAME pollutant VALUE total_in) i
LEFT JOIN (UNPIVOT (SELECT CASE WHEN flag = 'DARK' THEN 'dark' ELSE 'ais' END AS source, count(*) AS rows_out,
                           {_cols('sum(emissions_{p}_mt) AS {p}')} FROM emissions_union GROUP BY 1)
           ON {", ".join(POLLUTANTS)} INTO NAME pollutant VALUE total_out) o USING (source, pollutant)""")

DISTINCT_CLASSES_SQL = _statement((), f"""
SELECT vessel_class, count(*) AS rows, coalesce(vessel_class IN ({_CLASSES}), false) AS fishing
FROM ais_emissions GROUP BY vessel_class""")

PRORATE_BY_RATIO_SQL = _statement((), f"""
WITH g AS (SELECT month, lon_bin, lat_bin, flag, vessel_class, length_size_class_percentile, hours, kw_hours,
                  {_cols('sum(emissions_{p}_mt) AS emissions_{p}_mt')}
           FROM ais_emissions WHERE vessel_class IN ({_CLASSES}) GROUP BY ALL),
     c AS (SELECT month, lon_bin, lat_bin, length_size_class_percentile, {_cols('sum(emissions_{p}_mt) AS c_{p}')}
           FROM g GROUP BY ALL),
     d AS (SELECT month, lon_bin, lat_bin, length_size_class_percentile,
                  {_cols('sum(emissions_{p}_non_broadcasting_mt) AS d_{p}')} FROM dark_emissions GROUP BY ALL)
SELECT g.month, g.lon_bin, g.lat_bin, g.flag, g.vessel_class, g.length_size_class_percentile, g.hours, g.kw_hours,
       {_cols('g.emissions_{p}_mt + coalesce(g.emissions_{p}_mt / nullif(c.c_{p}, 0) * coalesce(d.d_{p}, 0), 0) AS emissions_{p}_mt')}
FROM g LEFT JOIN c ON g.month = c.month AND g.lon_bin = c.lon_bin AND g.lat_bin = c.lat_bin
  AND g.length_size_class_percentile IS NOT DISTINCT FROM c.length_size_class_percentile
LEFT JOIN d ON g.month = d.month AND g.lon_bin = d.lon_bin AND g.lat_bin = d.lat_bin
  AND g.length_size_class_percentile = d.length_size_class_percentile""")

CELL_BBOX_SQL = _statement(("pixel_year_flag",), """
SELECT * FROM pixel_year_flag WHERE lat_bin BETWEEN 36 AND 40 AND lon_bin BETWEEN -180 AND 180""")

MAP_BROADCAST_SQL = _statement(("pixel_year_flag",), """
SELECT lon_bin, lat_bin, year, flag, emissions_co2_mt AS co2 FROM pixel_year_flag WHERE flag <> 'DARK'""")

MAP_DARK_SQL = _statement(("pixel_year_flag",), """
SELECT lon_bin, lat_bin, year, emissions_co2_mt AS co2 FROM pixel_year_flag WHERE flag = 'DARK'""")

POLLUTANT_LONG_SQL = _statement(("zone_flag_year",), "\nUNION ALL\n".join(
        f"SELECT zone, flag, year, '{p}' AS pollutant, emissions_{p}_mt AS emissions_mt FROM zone_flag_year"
        for p in POLLUTANTS))

ZONE_MEAN_CO2_SQL = _statement(("zone_flag_year",), """
SELECT zone, avg(co2) AS mean_co2, count(*) AS years
FROM (SELECT zone, year, sum(emissions_co2_mt) AS co2 FROM zone_flag_year GROUP BY ALL) GROUP BY zone""")

CELL_MEAN_RESCALED_SQL = _statement(("pixel_year_flag",), """
SELECT lon_bin, lat_bin, mean_co2,
       CASE WHEN max(mean_co2) OVER () = min(mean_co2) OVER () THEN 0.0
            ELSE (mean_co2 - min(mean_co2) OVER ()) / (max(mean_co2) OVER () - min(mean_co2) OVER ()) END AS scaled
FROM (SELECT lon_bin, lat_bin, avg(co2) AS mean_co2
      FROM (SELECT lon_bin, lat_bin, year, sum(emissions_co2_mt) AS co2 FROM pixel_year_flag GROUP BY ALL)
      GROUP BY ALL)""")

DARK_RATIO_BY_CELL_SQL = _statement(("emissions_union",), """
SELECT lon_bin, lat_bin, dark_co2, broadcast_co2, dark_co2 / nullif(broadcast_co2, 0) AS ratio FROM (
  SELECT lon_bin, lat_bin, coalesce(sum(CASE WHEN flag = 'DARK' THEN emissions_co2_mt END), 0.0) AS dark_co2,
         coalesce(sum(CASE WHEN flag <> 'DARK' THEN emissions_co2_mt END), 0.0) AS broadcast_co2,
         count(CASE WHEN flag <> 'DARK' THEN 1 END) AS nb
  FROM emissions_union GROUP BY ALL) WHERE nb > 0""")

LUMP_OTHER_SQL = _statement(("emissions_union",), """
SELECT label, sum(co2) AS co2, CAST(sum(rows) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN row_number() OVER (ORDER BY co2 DESC, vessel_class) <= 10 THEN vessel_class ELSE 'other' END AS label,
         co2, rows
  FROM (SELECT vessel_class, coalesce(sum(emissions_co2_mt), 0.0) AS co2, count(*) AS rows
        FROM emissions_union WHERE flag <> 'DARK' GROUP BY ALL)) GROUP BY label""")

CUMULATIVE_SHARE_SQL = _statement(("emissions_union",), """
SELECT vessel_class, CAST(row_number() OVER o AS INTEGER) AS position, co2, fraction,
       sum(fraction) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_fraction
FROM (SELECT vessel_class, co2, co2 / nullif(sum(co2) OVER (), 0) AS fraction
      FROM (SELECT vessel_class, coalesce(sum(emissions_co2_mt), 0.0) AS co2
            FROM emissions_union WHERE flag <> 'DARK' GROUP BY ALL))
WINDOW o AS (ORDER BY co2 DESC, vessel_class)""")

CLASS_YEAR_TOTALS_SQL = _statement(("emissions_union",), """
SELECT CASE grouping(year, flag, vessel_class) WHEN 0 THEN 'year_flag_class' WHEN 2 THEN 'year_class'
            WHEN 6 THEN 'class' WHEN 5 THEN 'flag' WHEN 3 THEN 'year' WHEN 7 THEN 'all' END AS level,
       year, flag, vessel_class, coalesce(sum(emissions_co2_mt), 0.0) AS co2
FROM (SELECT TRY_CAST(substr(year_month, 1, 4) AS INTEGER) AS year, flag, vessel_class, emissions_co2_mt
      FROM emissions_union WHERE flag <> 'DARK')
GROUP BY GROUPING SETS ((year, flag, vessel_class), (year, vessel_class), (vessel_class), (flag), (year), ())""")

CLASS_COUNT_SHARE_SQL = _statement(("emissions_union",), """
SELECT length_size_class_percentile, vessel_class, rows,
       rows / sum(rows) OVER (PARTITION BY vessel_class) AS share
FROM (SELECT length_size_class_percentile, vessel_class, count(*) AS rows FROM emissions_union
      WHERE flag <> 'DARK' GROUP BY ALL)""")

BOXPLOT_BY_CLASS_SQL = _statement(("emissions_union",), """
SELECT vessel_class, min(emissions_co2_mt) AS min, quantile_cont(emissions_co2_mt, 0.25) AS q1,
       quantile_cont(emissions_co2_mt, 0.5) AS median, quantile_cont(emissions_co2_mt, 0.75) AS q3,
       max(emissions_co2_mt) AS max
FROM emissions_union WHERE flag <> 'DARK' AND emissions_co2_mt IS NOT NULL GROUP BY vessel_class""")

ZONE_CELL_CO2_SQL = _statement(("cell_zone_area", "pixel_year_flag"), """
SELECT s.lon_bin, s.lat_bin, s.share, s.share * coalesce(p.co2, 0.0) AS co2
FROM (SELECT * FROM cell_zone_area WHERE zone = 41) s
LEFT JOIN (SELECT lon_bin, lat_bin, sum(emissions_co2_mt) AS co2 FROM pixel_year_flag GROUP BY ALL) p
  USING (lon_bin, lat_bin)""")

CATCH_LOSS_BY_ZONE_SQL = _statement(("catch_clean", "zone_flag_year"), """
SELECT zone, catch_before, catch_after, 100.0 * (catch_before - catch_after) / nullif(catch_before, 0) AS pct_lost
FROM (SELECT c.zone, coalesce(sum(c.catch_tons), 0.0) AS catch_before,
             coalesce(sum(CASE WHEN EXISTS (SELECT 1 FROM zone_flag_year z WHERE z.zone = c.zone
                                            AND z.year = c.year AND z.flag = c.flag) THEN c.catch_tons END), 0.0)
               AS catch_after
      FROM catch_clean c GROUP BY ROLLUP (c.zone))""")

LOST_FLAGS_BY_ZONE_SQL = _statement(("zone_flag_year", "catch_clean"), """
SELECT zone, string_agg(flag, ', ' ORDER BY flag) AS lost_flags, count(*) AS n_lost,
       coalesce(sum(co2), 0.0) AS lost_co2
FROM (SELECT zone, flag, sum(emissions_co2_mt) AS co2 FROM zone_flag_year WHERE flag <> 'DARK' GROUP BY ALL) e
WHERE NOT EXISTS (SELECT 1 FROM catch_clean c WHERE c.zone = e.zone AND c.flag = e.flag)
GROUP BY zone""")

FLAGS_WITHOUT_EMISSIONS_SQL = _statement(("catch_clean", "zone_flag_year"), """
SELECT flag, coalesce(sum(catch_tons), 0.0) AS catch_tons FROM catch_clean
WHERE flag IS NOT NULL AND flag NOT IN (SELECT flag FROM zone_flag_year) GROUP BY flag""")

EPUC_GROUP_YEAR_SQL = _statement(("attribution_primary",), """
SELECT isscaap_group, isscaap, year, coalesce(sum(total_co2_mt), 0.0) AS total_emissions_co2,
       coalesce(sum(total_tons_by_species), 0.0) AS total_catch,
       coalesce(sum(total_co2_mt), 0.0) / nullif(coalesce(sum(total_tons_by_species), 0.0), 0) AS emissions_unit_catch
FROM attribution_primary WHERE year <= 2022 GROUP BY ALL""")

EPUC_FLAG_YEAR_SQL = _statement(("attribution_primary",), """
SELECT flag, year, coalesce(sum(total_co2_mt), 0.0) AS total_emissions_co2,
       coalesce(sum(total_tons_by_species), 0.0) AS total_catch,
       coalesce(sum(total_co2_mt), 0.0) / nullif(coalesce(sum(total_tons_by_species), 0.0), 0) AS emissions_unit_catch
FROM attribution_primary WHERE year <= 2022 GROUP BY flag, year""")

UNMATCHED_EMISSIONS_BY_YEAR_SQL = _statement(("combined_allocation",), """
SELECT year, co2_mt, unmatched_co2_mt, unmatched_rows, unmatched_co2_mt / nullif(co2_mt, 0) AS unmatched_share
FROM (SELECT year, coalesce(sum(total_co2_mt), 0.0) AS co2_mt,
             coalesce(sum(CASE WHEN species_identifier = 99999999 THEN total_co2_mt END), 0.0) AS unmatched_co2_mt,
             count(CASE WHEN species_identifier = 99999999 THEN 1 END) AS unmatched_rows
      FROM combined_allocation GROUP BY year)""")

EPUC_ZONE_YEAR_SQL = _statement(("attribution_primary",), """
SELECT zone, year, coalesce(sum(total_co2_mt), 0.0) AS total_emissions_co2,
       coalesce(sum(total_tons_by_species), 0.0) AS total_catch,
       coalesce(sum(total_co2_mt), 0.0) / nullif(coalesce(sum(total_tons_by_species), 0.0), 0) AS emissions_unit_catch
FROM attribution_primary WHERE year <= 2022 GROUP BY ALL""")

SPOTLIGHT_GROUP_SQL = _statement(("attribution_primary",), """
SELECT year, coalesce(sum(total_co2_mt), 0.0) AS sum_emissions, coalesce(sum(total_tons_by_species), 0.0) AS total_catch
FROM attribution_primary WHERE zone = 77 AND isscaap_group = 'Salmons, trouts, smelts' GROUP BY year""")

YEARLY_TREND_SQL = _statement(("attribution_primary",), """
SELECT year, co2 AS total_co2_emissions_mt, catch AS total_catch_tonnes,
       round_even(co2 / nullif(catch, 0), 2) AS emissions_per_catch,
       round_even(100.0 * (co2 - lag(co2) OVER o) / nullif(lag(co2) OVER o, 0), 0) AS pct_change_emissions,
       round_even(100.0 * (catch - lag(catch) OVER o) / nullif(lag(catch) OVER o, 0), 0) AS pct_change_catch
FROM (SELECT year, coalesce(sum(total_co2_mt), 0.0) AS co2, coalesce(sum(total_tons_by_species), 0.0) AS catch
      FROM attribution_primary GROUP BY year)
WINDOW o AS (ORDER BY year)""")

CO2E_YEARLY_SQL = _statement(("attribution_primary",), """
SELECT year, co2e, total_catch, co2e / nullif(total_catch, 0) AS co2e_per_catch FROM (
  SELECT year, coalesce(sum(coalesce(total_co2_mt, 0) + coalesce(82.5 * total_ch4_mt, 0)
                            + coalesce(273.0 * total_n2o_mt, 0)), 0.0) AS co2e,
         coalesce(sum(total_tons_by_species), 0.0) AS total_catch
  FROM attribution_primary GROUP BY year)""")

GROUP_YEAR_FLAG_SQL = _statement(("attribution_primary",), """
SELECT isscaap_group, year, flag, coalesce(sum(total_co2_mt), 0.0) AS co2,
       coalesce(sum(total_tons_by_species), 0.0) AS catch
FROM attribution_primary GROUP BY ALL""")

TOP_FLAGS_YEARLY_SQL = _statement(("attribution_primary",), """
SELECT a.flag, a.year, t.rank, coalesce(sum(a.total_co2_mt), 0.0) AS co2
FROM attribution_primary a JOIN (
  SELECT flag, CAST(row_number() OVER (ORDER BY coalesce(sum(total_co2_mt), 0.0) DESC, flag) AS INTEGER) AS rank
  FROM attribution_primary WHERE flag IS NOT NULL GROUP BY flag QUALIFY rank <= 10) t USING (flag)
GROUP BY a.flag, a.year, t.rank""")

TOP_GROUPS_YEARLY_SQL = _statement(("attribution_primary",), """
SELECT a.isscaap_group, a.year, t.rank, coalesce(sum(a.total_co2_mt), 0.0) AS co2,
       coalesce(sum(a.total_tons_by_species), 0.0) AS catch
FROM attribution_primary a JOIN (
  SELECT isscaap_group,
         CAST(row_number() OVER (ORDER BY coalesce(sum(total_co2_mt), 0.0) DESC, isscaap_group) AS INTEGER) AS rank
  FROM attribution_primary WHERE isscaap_group IS NOT NULL GROUP BY isscaap_group QUALIFY rank <= 10) t
  USING (isscaap_group)
GROUP BY a.isscaap_group, a.year, t.rank""")

SPECIES_COST_SQL = _statement(("combined_allocation",), """
SELECT year, flag, coalesce(sum(total_co2_mt), 0.0) AS co2, count(*) AS rows,
       coalesce(sum(total_co2_mt), 0.0) / count(*) AS co2_per_row
FROM combined_allocation WHERE species_identifier = 1000000 GROUP BY ALL""")

SOURCE_TOTALS_SQL = _statement(("zone_flag_year", "attribution_primary", "attribution_alt"), """
SELECT z.total_co2, a.co2 AS co2_primary, b.co2 AS co2_alt, a.catch AS catch_primary, b.catch AS catch_alt,
       b.catch - a.catch AS catch_difference, a.co2 / nullif(a.catch, 0) AS epuc_primary,
       b.co2 / nullif(b.catch, 0) AS epuc_alt, abs(a.co2 - b.co2) <= 1e-5 * a.co2 AS totals_match
FROM (SELECT coalesce(sum(emissions_co2_mt), 0.0) AS total_co2 FROM zone_flag_year) z,
     (SELECT coalesce(sum(total_co2_mt), 0.0) AS co2,
             coalesce(sum(CASE WHEN year <= 2019 THEN total_tons_by_species END), 0.0) AS catch
      FROM attribution_primary) a,
     (SELECT coalesce(sum(total_co2_mt), 0.0) AS co2,
             coalesce(sum(CASE WHEN year <= 2019 THEN total_tons_by_species END), 0.0) AS catch
      FROM attribution_alt) b""")

EPUC_SAME_WINDOW_SQL = _statement(("attribution_primary", "attribution_alt"), """
SELECT source, co2, catch, co2 / nullif(catch, 0) AS epuc FROM (
  SELECT 'primary' AS source, coalesce(sum(total_co2_mt), 0.0) AS co2,
         coalesce(sum(total_tons_by_species), 0.0) AS catch
  FROM attribution_primary WHERE year BETWEEN 2016 AND 2019
  UNION ALL
  SELECT 'alt', coalesce(sum(total_co2_mt), 0.0), coalesce(sum(total_tons_by_species), 0.0)
  FROM attribution_alt WHERE year BETWEEN 2016 AND 2019)""")

_SOURCE_COMPARISON_SELECT = """
SELECT isscaap_group, isscaap, pc AS primary_co2, pt AS primary_catch, ac AS alt_co2, bt AS alt_catch,
       pc / nullif(pt, 0) AS primary_epuc, ac / nullif(bt, 0) AS alt_epuc
FROM (SELECT a.isscaap_group, a.isscaap, coalesce(sum(a.total_co2_mt), 0.0) AS pc,
             coalesce(sum(a.total_tons_by_species), 0.0) AS pt, coalesce(sum(b.total_co2_mt), 0.0) AS ac,
             coalesce(sum(b.total_tons_by_species), 0.0) AS bt
      FROM attribution_primary a JOIN attribution_alt b
        ON a.zone = b.zone AND a.year = b.year AND a.flag IS NOT DISTINCT FROM b.flag AND a.scientific_name = b.species
      GROUP BY ALL)"""

SOURCE_COMPARISON_SQL = _statement(("attribution_primary", "attribution_alt"), _SOURCE_COMPARISON_SELECT)

FLAG_MATCH_SQL = _statement(("vf",), "SELECT * FROM vf")

FLAG_MATCH_COUNTS_SQL = _statement(("vf",), """
SELECT match, count(*) AS counts, round_even(100.0 * count(*) / sum(count(*)) OVER (), 0) AS percent
FROM vf GROUP BY match""")

FLAG_MATCH_EMISSIONS_SQL = _statement(("vf",), """
SELECT match, avg(prop) AS avg_prop, coalesce(sum(emissions), 0.0) AS sum_emissions FROM (
  SELECT year, match, emissions,
         round_even(100.0 * emissions / nullif(sum(emissions) OVER (PARTITION BY year), 0), 1) AS prop
  FROM (SELECT year, match, coalesce(sum(emissions_co2_mt), 0.0) AS emissions FROM vf GROUP BY ALL))
GROUP BY match""")

FLAG_OVERESTIMATE_SQL = _statement(("vf",), _mismatch("flag", "percent_emissions_leaving_by_flag"))

FLAG_UNDERESTIMATE_SQL = _statement(("vf",), _mismatch("home", "percent_emissions_arriving_by_home"))

FLAG_OVERESTIMATE_TOP10_SQL = _statement(("vf",), _top10("flag", "percent_emissions_leaving_by_flag"))

FLAG_UNDERESTIMATE_TOP10_SQL = _statement(("vf",), _top10("home", "percent_emissions_arriving_by_home"))

SOURCE_COMPARISON_LONG_SQL = _statement(("attribution_primary", "attribution_alt"), f"""
SELECT isscaap_group, isscaap, 'primary' AS entity, primary_epuc AS emissions_unit_catch
FROM ({_SOURCE_COMPARISON_SELECT}) sc
UNION ALL
SELECT isscaap_group, isscaap, 'alt', alt_epuc FROM ({_SOURCE_COMPARISON_SELECT}) sc""")

POLLUTANT_TOTALS_SQL = _statement(("emissions_union",), f"""
SELECT dimension, category, year, pollutant, coalesce(sum(amount), 0.0) AS emissions_mt
FROM (SELECT unnest(['all', 'flag', 'vessel_class', 'length_class']) AS dimension,
             unnest([NULL, flag, vessel_class, CAST(length_size_class_percentile AS VARCHAR)]) AS category,
             CAST(left(year_month, 4) AS INTEGER) AS year, {_cols('emissions_{p}_mt')} FROM emissions_union) u,
     LATERAL (SELECT unnest([{_cols("'{p}'")}]) AS pollutant, unnest([{_cols('emissions_{p}_mt')}]) AS amount) p
GROUP BY ALL""")

CATCH_STATUS_BY_AREA_SQL = """
SELECT area_code, status, a.name_en AS area_name, inland_marine_group_en AS area_kind, ocean_group_en AS ocean,
       s.name_en AS status_name, "rows", tonnes, tonnes / nullif(sum(tonnes) OVER (PARTITION BY area_code), 0) AS share
FROM (SELECT area_code, status, count(*) AS "rows", coalesce(sum(value), 0.0) AS tonnes
      FROM capture_quantity GROUP BY ALL) c
LEFT JOIN water_areas a ON a.code = area_code LEFT JOIN status_symbols s ON s.symbol = status"""

CATCH_LOSS_BY_SOURCE_SQL = _statement(("catch_clean", "alt_catch_clean", "zone_flag_year"), """
SELECT source, scope, zone, coalesce(sum(tons), 0.0) AS catch_total,
       coalesce(sum(tons) FILTER (NOT met), 0.0) AS catch_lost,
       100.0 * coalesce(sum(tons) FILTER (NOT met), 0.0) / nullif(sum(tons), 0) AS pct_lost,
       string_agg(DISTINCT flag, ', ' ORDER BY flag) FILTER (flag IS NOT NULL AND NOT emits) AS lost_flags,
       count(DISTINCT flag) FILTER (NOT emits) AS n_lost_flags
FROM (SELECT source, scope, CASE WHEN scope = 'zone' THEN c.zone END AS zone, flag, tons,
             EXISTS (SELECT 1 FROM zone_flag_year z WHERE z.zone = c.zone AND z.year = c.year AND z.flag = c.flag)
               AS met,
             EXISTS (SELECT 1 FROM zone_flag_year z WHERE (scope = 'all' OR z.zone = c.zone) AND z.flag = c.flag)
               AS emits
      FROM (SELECT 'primary' AS source, zone, year, flag, catch_tons AS tons FROM catch_clean
            UNION ALL SELECT 'alt', zone, year, flag, alt_catch_tons FROM alt_catch_clean) c,
           (VALUES ('zone'), ('all')) s(scope)) r
GROUP BY source, scope, zone""")

EMISSIONS_BALANCE_SQL = _statement(("pixel_year_flag", "cell_zone_area", "combined_allocation"), f"""
SELECT year, pollutant, coalesce(sum(amount) FILTER (part IN ('not_fishing', 'early_years', 'later')), 0.0) AS raw,
       {", ".join(f"coalesce(sum(amount) FILTER (part = '{part}'), 0.0) AS {part}"
                  for part in ("not_fishing", "early_years", "outside_zones", "without_catch", "with_catch"))},
       'ok' AS status
FROM (SELECT CAST(left(month, 4) AS INTEGER) AS year,
             CASE WHEN vessel_class IS NULL OR vessel_class NOT IN ({_CLASSES}) THEN 'not_fishing'
                  WHEN month < '2016' THEN 'early_years' ELSE 'later' END AS part, {_cols('emissions_{p}_mt AS {p}')}
      FROM ais_emissions
      UNION ALL SELECT CAST(left(month, 4) AS INTEGER), CASE WHEN month < '2016' THEN 'early_years' ELSE 'later' END,
             {_cols('emissions_{p}_non_broadcasting_mt')} FROM dark_emissions
      UNION ALL SELECT year, 'outside_zones', {_cols('emissions_{p}_mt')} FROM pixel_year_flag p
      WHERE NOT EXISTS (SELECT 1 FROM cell_zone_area c WHERE c.lon_bin = p.lon_bin AND c.lat_bin = p.lat_bin)
      UNION ALL SELECT year, CASE WHEN species_identifier = 99999999 THEN 'without_catch' ELSE 'with_catch' END,
             {_cols('total_{p}_mt')} FROM combined_allocation) u,
     LATERAL (SELECT unnest([{_cols("'{p}'")}]) AS pollutant, unnest([{_cols('{p}')}]) AS amount) p
GROUP BY year, pollutant""")

REPEATED_ROWS_SQL = """
WITH copies AS (
  SELECT 'ais_emissions' AS source, year(try_strptime(month, '%Y-%m-%d')) AS year, emissions_co2_mt AS amount, n
  FROM (SELECT *, count(*) AS n FROM ais_emissions GROUP BY ALL)
  UNION ALL SELECT 'dark_emissions', year(try_strptime(month, '%Y-%m-%d')), emissions_co2_non_broadcasting_mt, n
  FROM (SELECT *, count(*) AS n FROM dark_emissions GROUP BY ALL)
  UNION ALL SELECT 'capture_quantity', period, value, n FROM (SELECT *, count(*) AS n FROM capture_quantity GROUP BY ALL)
  UNION ALL SELECT 'region_catch', year, tonnes, n FROM (SELECT *, count(*) AS n FROM region_catch GROUP BY ALL)
  UNION ALL SELECT 'vessel_flags', year, emissions_co2_mt, n FROM (SELECT *, count(*) AS n FROM vessel_flags GROUP BY ALL))
SELECT source, year::INT AS year, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS extra_rows,
       coalesce(sum(amount * n), 0.0) AS amount, coalesce(sum(amount * (n - 1)), 0.0) AS extra_amount,
       100.0 * coalesce(sum(amount * (n - 1)), 0.0) / nullif(coalesce(sum(amount * n), 0.0), 0) AS pct_extra
FROM copies GROUP BY source, year"""

MAJOR_EMITTERS_SQL = """
WITH vessel AS (SELECT flag, year, ssvid, coalesce(sum(emissions_co2_mt), 0.0) AS co2 FROM vessel_flags GROUP BY ALL),
ranked AS (SELECT *, sum(co2) OVER (PARTITION BY flag, year) AS total,
                  sum(co2) OVER (PARTITION BY flag, year ORDER BY co2 DESC, ssvid ROWS UNBOUNDED PRECEDING) AS running
           FROM vessel)
SELECT flag, year, count(*) AS n_vessels, any_value(total) AS co2,
       CASE WHEN any_value(total) > 0 THEN 1 + count(*) FILTER (running < total / 2 * (1 - 1e-9)) END AS n_half,
       CASE WHEN any_value(total) > 0 THEN max(co2) / any_value(total) END AS largest_share
FROM ranked GROUP BY flag, year"""

EPUC_CHANGE_DRIVERS_SQL = _statement(("attribution_primary",), """
SELECT isscaap_group, isscaap, year, coalesce(e1 / a1, 0) - coalesce(e0 / a0, 0) AS change,
       CASE WHEN c0 > 0 AND c1 > 0 THEN (c1 / a1 - c0 / a0) * (e0 / c0 + e1 / c1) / 2 END AS mix_effect,
       CASE WHEN c0 > 0 AND c1 > 0 THEN (e1 / c1 - e0 / c0) * (c0 / a0 + c1 / a1) / 2 END AS rate_effect
FROM (SELECT k.isscaap_group, k.isscaap, k.year, sum(e) FILTER (g.year = k.year) AS e1, sum(c) FILTER (g.year = k.year) AS c1,
             sum(e) FILTER (g.year < k.year) AS e0, sum(c) FILTER (g.year < k.year) AS c0,
             any_value(n.a) AS a1, any_value(b.a) AS a0
      FROM (SELECT DISTINCT isscaap_group, isscaap, unnest([year, year + 1]) AS year FROM attribution_primary WHERE year <= 2022) k
      JOIN (SELECT isscaap_group, isscaap, year, sum(total_co2_mt) AS e, sum(total_tons_by_species) AS c
            FROM attribution_primary WHERE year <= 2022 GROUP BY ALL) g
        ON g.isscaap_group IS NOT DISTINCT FROM k.isscaap_group AND g.isscaap IS NOT DISTINCT FROM k.isscaap
           AND g.year IN (k.year, k.year - 1)
      JOIN (SELECT year, sum(total_tons_by_species) AS a FROM attribution_primary GROUP BY year) n ON n.year = k.year AND n.a > 0
      JOIN (SELECT year, sum(total_tons_by_species) AS a FROM attribution_primary GROUP BY year) b ON b.year = k.year - 1 AND b.a > 0
      WHERE k.year <= 2022 GROUP BY ALL)""")
