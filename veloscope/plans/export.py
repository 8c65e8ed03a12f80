"""Summary exports: CSV with the measurement's published headers, wide pivots and merging.

Per-area and per-country CSV files have headers of their own (only the breakdown metrics
present there), and raw surface values can differ only by case, which Spark column names
cannot tell apart. CSV lines are therefore built as text with column expressions and written
with the text writer, partitioned so each country (or area) lands in its own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ascii_slug

# Published CSV headers of the summary columns, in file order.
CSV_HEADERS = (
    ("country", "Country"), ("city", "City"), ("lat_lon", "Lat, Lon"), ("area_km2", "Area"), ("run_date", "Date"),
    ("main_km", "overview-main-road-network"), ("local_km", "overview-local-road-network"),
    ("local_contra_km", "local-contra"), ("local_oneway_km", "local-oneway"), ("local_twoway_km", "local-twoway"),
    ("ratio_contraflow", "ratio-contraflow"),
    ("track_km", "overview-cycle_tracks-km"), ("lane_km", "overview-cycle_lanes-km"),
    ("shared_pedestrians_km", "overview-shared_pedestrians-km"),
    ("total_km", "overview-total-cycle-infrastructure"), ("busway_km", "overview-busways-km"),
    ("street_km", "overview-cycle_streets-km"), ("extended_km", "overview-ext-cycle-infrastructure"),
    ("ratio_tracks_main", "ratio-cycle_tracks-main_roads"), ("ratio_infra_main", "ratio-cycle_infra-main_roads"),
)
FACILITY_FIELDS = ("track_km", "lane_km", "shared_pedestrians_km", "total_km", "busway_km", "street_km",
                   "extended_km", "ratio_tracks_main", "ratio_infra_main")
HEADER_TO_FIELD = {h: f for f, h in CSV_HEADERS}


def csv_field(value: Column) -> Column:
    """Quote a text field when it holds a comma, quote or line break (RFC 4180)."""
    v = F.coalesce(value, F.lit(""))
    needs = v.rlike('[",\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def csv_number(value: Column) -> Column:
    """A float printed with three decimals (half-even), empty when NULL."""
    return F.when(value.isNull(), F.lit("")).otherwise(F.format_string("%.3f", F.bround(value, 3)))


def _in_metric_order(metric: Column) -> Column:
    """Sort key of breakdown columns: type-* first, then the others, each by name."""
    return F.struct((~metric.startswith("type-")).alias("later"), metric.alias("metric"))


def _summary_cells() -> list[tuple[str, Column]]:
    cells = []
    for field, header in CSV_HEADERS:
        col = F.col(field)
        if field in ("country", "city", "lat_lon", "run_date"):
            text = csv_field(col)
        else:
            text = csv_number(col)
        cells.append((header, text))
    return cells


def summary_lines(summary: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Per area: area_id, country, header (its own columns) and line (its values) as CSV text.

    Facility columns appear only for areas with facilities; breakdown columns follow in
    metric order (type-* first, then surface-*).
    """
    metrics = (breakdown.groupBy("area_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   _in_metric_order(F.col("metric")).alias("order"), "metric", "km"))).alias("m")))
    rows = summary.join(metrics, "area_id", "left")
    has_fac = F.col("track_km").isNotNull()
    head, vals = [], []
    for header, text in _summary_cells():
        field = HEADER_TO_FIELD[header]
        optional = field in FACILITY_FIELDS
        head.append(F.when(has_fac | F.lit(not optional), csv_field(F.lit(header))))
        vals.append(F.when(has_fac | F.lit(not optional), text))
    m = F.coalesce(F.col("m"), F.array().cast(
        "array<struct<order:struct<later:boolean,metric:string>,metric:string,km:double>>"))
    head_extra = F.transform(m, lambda e: csv_field(e["metric"]))
    vals_extra = F.transform(m, lambda e: csv_number(e["km"]))
    header_line = F.array_join(F.concat(F.filter(F.array(*head), lambda x: x.isNotNull()), head_extra), ",")
    value_line = F.array_join(F.concat(F.filter(F.array(*vals), lambda x: x.isNotNull()), vals_extra), ",")
    return rows.select("area_id", "country", header_line.alias("header"), value_line.alias("line"))


def write_area_summaries(lines: DataFrame, path: str, areas: DataFrame | None = None) -> None:
    """One CSV file per area (header and one row) under ``country_slug=<slug>/area=<area_id>``.

    Of the measured ``areas`` (area_id, country), those without a summary get an empty file in
    place of an earlier one.
    """
    if areas is not None:
        lines = areas.select("area_id", "country").join(lines.drop("country"), "area_id", "left")
    text = lines.select(F.concat_ws("\n", "header", "line").alias("value"),
                        ascii_slug(F.col("country")).alias("country_slug"), F.col("area_id").alias("area"))
    (text.repartition("country_slug", "area")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country_slug", "area").text(path))


def write_sorted_csv(summary: DataFrame, breakdown: DataFrame, path: str, group_col: str = "country") -> None:
    """One sorted CSV per country slug: header, then rows by country, city, area_id.

    The header holds the base columns plus every breakdown metric present in that country;
    absent cells are empty. Each country is written by one task in sorted order.
    """
    slug = ascii_slug(F.col(group_col))
    metrics = breakdown.join(summary.select("area_id", slug.alias("country_slug")), "area_id")
    per_group = metrics.groupBy("country_slug").agg(F.transform(
        F.array_sort(F.collect_set(_in_metric_order(F.col("metric")))), lambda o: o["metric"]).alias("names"))
    per_area = breakdown.groupBy("area_id").agg(F.map_from_entries(F.collect_list(F.struct("metric", "km"))).alias("kv"))
    rows = (summary.withColumn("country_slug", slug)
            .join(per_group, "country_slug", "left")
            .join(per_area, "area_id", "left"))
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    base_head = F.array(*[F.lit(h) for _, h in CSV_HEADERS])
    base_vals = F.array(*[t for _, t in _summary_cells()])
    extra_vals = F.transform(names, lambda n: csv_number(F.col("kv")[n]))
    line = F.array_join(F.concat(base_vals, extra_vals), ",")
    header = F.array_join(F.concat(F.transform(base_head, csv_field), F.transform(names, csv_field)), ",")
    body = rows.select("country_slug", F.lit(1).alias("k"), "country", "city", "area_id", line.alias("value"))
    heads = (rows.groupBy("country_slug").agg(F.first(header).alias("value"))
             .select("country_slug", F.lit(0).alias("k"), F.lit(None).cast("string").alias("country"),
                     F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("area_id"), "value"))
    (heads.unionByName(body)
     .repartition("country_slug")
     .sortWithinPartitions("country_slug", "k", "country", "city", "area_id")
     .select("value", "country_slug")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country_slug").text(path))


def write_overall_csv(summary: DataFrame, breakdown: DataFrame, path: str) -> None:
    """The overall summary as one sorted CSV file (every metric present as a column)."""
    write_sorted_csv(summary.withColumn("_all", F.lit("all")), breakdown, path, group_col="_all")


def coordinates_rows(areas: DataFrame) -> DataFrame:
    """country, name, area, lat, lon of every area (the coordinates export)."""
    return areas.select("country", "name", F.col("area_km2").alias("area"), "lat", "lon")


def write_coordinates_csv(areas: DataFrame, path: str) -> None:
    """One CSV with header per country slug: country,name,area,lat,lon, values unrounded."""
    (coordinates_rows(areas).withColumn("country_slug", ascii_slug(F.col("country")))
     .repartition("country_slug")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .partitionBy("country_slug").csv(path))


def _unquote(field: Column) -> Column:
    """A CSV field without its surrounding quotes, doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Fields of one CSV line (commas inside quotes are kept), unquoted."""
    fields = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(fields, _unquote)


def read_area_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-area CSV files as area_id, header (array) and values (array), one row per file."""
    schema = "value string, country_slug string, area string"
    files = spark.read.schema(schema).text(path, wholetext=True).where(F.trim(F.col("value"), F.lit("\n")) != "")
    lines = F.split(F.regexp_replace(F.col("value"), r"\n+$", ""), "\n")
    return files.select(F.col("area").alias("area_id"),
                        split_csv_line(F.get(lines, 0)).alias("header"),
                        split_csv_line(F.get(lines, 1)).alias("values"))


SUMMARY_HEADER_FIELDS = {h: f for f, h in CSV_HEADERS if f not in ("country", "city", "lat_lon", "run_date")}


def merge_summaries(files: DataFrame) -> DataFrame:
    """Long form of stored per-area summaries: area_id, metric, value for every numeric column present.

    Base columns are named as in the summary (main_km, ...); breakdown columns keep their
    metric name. A column that is present but empty gives a null. Nothing is summed or deduplicated.
    """
    cells = files.select("area_id", F.explode(F.arrays_zip(F.col("header").alias("h"),
                                                           F.col("values").alias("v"))).alias("c"))
    name = F.col("c.h")
    mapping = F.create_map(*[x for h, f in SUMMARY_HEADER_FIELDS.items() for x in (F.lit(h), F.lit(f))])
    metric = F.coalesce(mapping[name], name)
    text_cols = ("Country", "City", "Lat, Lon", "Date")
    value = F.when(F.col("c.v") != "", F.col("c.v")).cast("double")
    return (cells.where(~name.isin(*text_cols))
            .select("area_id", metric.alias("metric"), value.alias("value")))


def metric_names(breakdown: DataFrame) -> list[str]:
    """The distinct breakdown metric names, type-* first, then surface-*, each sorted.

    Only these labels reach the driver; they are the columns of the wide form.
    """
    names = [r["metric"] for r in breakdown.select("metric").distinct().collect()]
    return sorted(names, key=lambda m: (not m.startswith("type-"), m))


def column_names(metrics: list[str]) -> list[str]:
    """Column names of the metrics: of names that differ only in case, all but the first get ~2, ~3, ..."""
    seen: dict[str, int] = {}
    names = []
    for metric in metrics:
        seen[metric.lower()] = seen.get(metric.lower(), 0) + 1
        names.append(metric if seen[metric.lower()] == 1 else f"{metric}~{seen[metric.lower()]}")
    return names


def wide_summary(summary: DataFrame, breakdown: DataFrame, metrics: list[str]) -> DataFrame:
    """One wide row per area: summary columns plus one column per metric (NULL where absent).

    ``metrics`` are the pivot labels, collected by the caller; only labels reach the driver.
    Spark tells columns apart without regard to case, so see ``column_names`` for their names.
    """
    per_area = (breakdown.groupBy("area_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("metric", "km"))).alias("kv")))
    rows = summary.join(per_area, "area_id", "left")
    return rows.select(*summary.columns, *[
        F.col("kv")[m].alias(name) for m, name in zip(metrics, column_names(metrics))])

