"""Stored layers: Parquet partitioned by country slug, CSV exports and GeoJSON lines.

Layers are written with Spark's dynamic partition overwrite, so writing the same rows twice
leaves the same stored rows, and reading back with the declared schema keeps partition
values such as '01' as strings.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ascii_slug

log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (a metadata listing, as Spark's own file index does)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partitions: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read a partitioned layer with a fixed schema; a layer never written gives zero rows."""
    parts = partitions or {"country_slug": T.StringType()}
    full = T.StructType(list(schema.fields) + [T.StructField(k, v) for k, v in parts.items()])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def layer_counts(df: DataFrame, layer: str) -> DataFrame:
    """layer, country_slug, n_rows of a layer's rows."""
    return (df.groupBy("country_slug").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(layer).alias("layer"), "country_slug", "n_rows"))


def scan_layer(spark: SparkSession, root: str, layer: str, schema: T.StructType,
               country_slugs: list[str] | None = None) -> DataFrame:
    """Stored rows of one layer for the chosen country slugs (all if None), declared columns only."""
    df = read_partitioned(spark, f"{root}/{layer}", schema)
    if country_slugs is not None:
        df = df.where(F.col("country_slug").isin(*country_slugs))
    return df.select(*schema.fieldNames())


def _coordinates(g, geometry_type: str):
    if geometry_type == "MultiLineString":
        return F.transform(g, lambda part: F.transform(part, lambda p: F.array(p["x"], p["y"])))
    return F.transform(g, lambda poly: F.transform(poly, lambda ring: F.transform(
        ring, lambda p: F.array(p["x"], p["y"]))))


def geojson_lines(df: DataFrame, geometry: str = "geometry", geometry_type: str = "MultiLineString",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One GeoJSON Feature per row as a ``value`` string, for GIS tools.

    Coordinates become [x, y] pairs; every other column except ``keep`` becomes a property,
    and the ``keep`` columns stay beside the text (for partitioning the output).
    """
    props = [c for c in df.columns if c != geometry and c not in keep]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit(geometry_type).alias("type"),
                 _coordinates(F.col(geometry), geometry_type).alias("coordinates")).alias("geometry"),
        F.struct(*props).alias("properties"))
    return df.select(F.to_json(feature).alias("value"), *keep)


def write_geojson_lines(df: DataFrame, path: str, geometry_type: str = "MultiLineString") -> None:
    """Export a layer as GeoJSON lines, partitioned by country slug when the layer has one."""
    if "country_slug" in df.columns:
        (geojson_lines(df, geometry_type=geometry_type, keep=("country_slug",))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("country_slug").text(path))
    else:
        geojson_lines(df, geometry_type=geometry_type).write.mode("overwrite").text(path)


def split_by_attribute(df: DataFrame, path: str, attribute: str = "CNTR_CODE") -> DataFrame:
    """Write one output per distinct value of ``attribute`` (NULL forms its own); return value, n_rows."""
    out = df.withColumn("_value", F.col(attribute).cast("string"))
    out.write.mode("overwrite").partitionBy("_value").parquet(path)
    return distinct_counts(df, attribute)


def distinct_counts(df: DataFrame, attribute: str) -> DataFrame:
    return (df.groupBy(F.col(attribute).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def distinct_attribute(df: DataFrame, attribute: str = "CNTR_CODE") -> DataFrame:
    """The distinct values of an attribute, NULL included once if present."""
    return df.select(F.col(attribute).cast("string").alias("value")).distinct()


def read_split(spark: SparkSession, path: str, schema: T.StructType, attribute: str) -> DataFrame:
    """Read back a split table with its schema; partition values stay strings."""
    df = read_partitioned(spark, path, schema, {"_value": T.StringType()})
    return df.drop("_value")


def write_area_files(df: DataFrame, path: str, suffix: str) -> None:
    """Store one file set per area, named ``<area slug>-<suffix>`` (the per-area layout)."""
    named = df.withColumn("file", F.concat(ascii_slug(F.col("area_name")), F.lit("-" + suffix)))
    (named.drop("area_name").hint("rebalance", "country_slug", "file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country_slug", "file").parquet(path))


def merge_layers(spark: SparkSession, path: str, name_filter: str, schema: T.StructType,
                 out: str) -> DataFrame:
    """Union of the stored per-area files whose name contains ``name_filter``, written to ``out``.

    Rows are not deduplicated; the merged layer is returned as read back.

    Partition pruning on the file-name column keeps the scan to the matching files.
    """
    df = read_partitioned(spark, path, schema, {"country_slug": T.StringType(), "file": T.StringType()})
    df.where(F.col("file").contains(name_filter)).select(*schema.fieldNames()).write.parquet(out)
    return spark.read.schema(schema).parquet(out)


# Reference SQL (DuckDB) of the split on the default attribute, over the regions table.
DISTINCT_ATTRIBUTE_SQL = "SELECT DISTINCT CAST(CNTR_CODE AS VARCHAR) AS value FROM nuts_regions"
SPLIT_BY_ATTRIBUTE_SQL = ("SELECT CAST(CNTR_CODE AS VARCHAR) AS value, count(*) AS n_rows "
                          "FROM nuts_regions GROUP BY 1")
