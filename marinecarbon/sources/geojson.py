"""Fishing-zone polygons from GeoJSON into the vertex table the overlay reads.

Accepted input: a GeoJSON FeatureCollection (one document per file) or
newline-delimited features (one Feature per line, which splits into many
read tasks). Each feature carries the zone number in a property and a Polygon
or MultiPolygon geometry in lon/lat degrees. The coordinates are read as raw
JSON text against a declared schema, parsed by geometry type with
``from_json`` (a Polygon becomes a one-part MultiPolygon), and flattened with
three ``posexplode`` steps into one row per vertex:

    zone, part_id, ring_id (0 = outer ring, 1.. = holes), seq, lon, lat

Features of other geometry types, or without a zone number, are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marinecarbon.operators.outlines import split_at_antimeridian

_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def _feature_schema(zone_property: str) -> T.StructType:
    geometry = T.StructType([T.StructField("type", T.StringType()),
                             T.StructField("coordinates", T.StringType())])
    props = T.StructType([T.StructField(zone_property, T.StringType())])
    return T.StructType([T.StructField("type", T.StringType()), T.StructField("properties", props),
                         T.StructField("geometry", geometry)])


def read_zone_geojson(spark: SparkSession, path: str, zone_property: str = "zone",
                      newline_delimited: bool = False, cut_at_antimeridian: bool = False) -> DataFrame:
    """Vertex table (zone, part_id, ring_id, seq, lon, lat) of the Polygon/MultiPolygon features at ``path``.

    With ``cut_at_antimeridian``, a part drawn across 180 degrees comes as valid parts on either side of it.
    """
    feature = _feature_schema(zone_property)
    if newline_delimited:
        features = spark.read.schema(feature).json(path)
    else:
        doc = T.StructType([T.StructField("features", T.ArrayType(feature))])
        features = spark.read.option("multiLine", True).schema(doc).json(path).select(
            F.explode("features").alias("f")).select("f.*")
    kind = F.col("geometry.type")
    coords = F.col("geometry.coordinates")
    parts = (F.when(kind == "Polygon", F.array(F.from_json(coords, _POLYGON)))
             .when(kind == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON)))
    g = features.select(F.col(f"properties.{zone_property}").try_cast("int").alias("zone"), parts.alias("_parts"))
    g = g.filter(F.col("zone").isNotNull() & F.col("_parts").isNotNull())
    p = g.select("zone", F.posexplode("_parts").alias("part_id", "_rings"))
    r = p.select("zone", "part_id", F.posexplode("_rings").alias("ring_id", "_points"))
    v = r.select("zone", "part_id", "ring_id", F.posexplode("_points").alias("seq", "_pt"))
    v = v.select(F.col("zone").cast("int"), F.col("part_id").cast("int"), F.col("ring_id").cast("int"),
                 F.col("seq").cast("int"), F.col("_pt")[0].alias("lon"), F.col("_pt")[1].alias("lat"))
    return split_at_antimeridian(v) if cut_at_antimeridian else v
