"""Exports and stored files: CSV text, per-value splits, per-area files and GeoJSON lines."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloscope.plans import export as X
from veloscope.schemas import SUMMARY, SUMMARY_COLUMNS
from veloscope.sources import layers as L


def test_numbers_print_three_decimals_half_even(spark):
    df = spark.createDataFrame([(v,) for v in (0.0625, 2.0625, 1.23456, -3.0, None)], "v double")
    got = [r.s for r in df.select(X.csv_number(F.col("v")).alias("s")).collect()]
    assert got == ["0.062", "2.062", "1.235", "-3.000", ""]


def _summary(spark):
    # Made-up areas: one with facilities, one without.
    base = dict.fromkeys(SUMMARY_COLUMNS)
    a = dict(base, area_id="A", area_kind="city", country="Kavelmoa", city="Nážikaţa, Nord", lat_lon="1.5, 2.0",
             area_km2=3.0, run_date="2026-12-01 10:30", main_km=6.0, local_km=8.0, local_contra_km=2.0,
             local_oneway_km=2.0, local_twoway_km=4.0, ratio_contraflow=0.5, track_km=7.0, lane_km=3.0,
             shared_pedestrians_km=2.0, total_km=12.0, busway_km=1.0, street_km=2.0, extended_km=15.0,
             ratio_tracks_main=7 / 6, ratio_infra_main=2.0)
    b = dict(base, area_id="B", area_kind="city", country="Kavelmoa", city="Éka", lat_lon="3.0, 4.0",
             area_km2=1.0, run_date="2026-12-01 10:30", main_km=0.0, local_km=1.0, local_contra_km=0.0,
             local_oneway_km=0.0, local_twoway_km=1.0, ratio_contraflow=0.0)
    summary = spark.createDataFrame([tuple(r[c] for c in SUMMARY_COLUMNS) for r in (a, b)], SUMMARY)
    breakdown = spark.createDataFrame([("A", "type-track-bidirectional", 4.0), ("A", "surface-track-Asphalt", 2.0),
                                       ("A", "surface-track-asphalt", 1.0)], "area_id string, metric string, km double")
    return summary, breakdown


def test_area_lines_have_their_own_headers(spark):
    summary, breakdown = _summary(spark)
    lines = {r.area_id: r for r in X.summary_lines(summary, breakdown).collect()}
    head_a = lines["A"].header.split(",")
    assert head_a[:5] == ["Country", "City", '"Lat', ' Lon"', "Area"]
    assert head_a[-3:] == ["type-track-bidirectional", "surface-track-Asphalt", "surface-track-asphalt"]
    assert "overview-cycle_tracks-km" not in lines["B"].header
    assert lines["A"].line.startswith('Kavelmoa,"Nážikaţa, Nord","1.5, 2.0",3.000,')


def test_stored_area_files_merge_back(spark):
    summary, breakdown = _summary(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="veloscope-csv-"), "areas")
    X.write_area_summaries(X.summary_lines(summary, breakdown), out)
    long = X.merge_summaries(X.read_area_summaries(spark, out))
    got = {(r.area_id, r.metric): r.value for r in long.collect()}
    assert got[("A", "main_km")] == 6.0 and got[("A", "surface-track-Asphalt")] == 2.0
    assert got[("A", "ratio_tracks_main")] == 1.167
    assert ("B", "track_km") not in got and got[("B", "local_km")] == 1.0


def test_sorted_country_file(spark):
    summary, breakdown = _summary(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="veloscope-csv-"), "country")
    X.write_sorted_csv(summary, breakdown, out)
    files = glob.glob(os.path.join(out, "country_slug=Kavelmoa", "*.txt"))
    text = "".join(open(f, encoding="utf-8").read() for f in files).splitlines()
    assert text[0].startswith("Country,City,")
    assert [line.split(",")[1] for line in text[1:]] == ['"Nážikaţa', "Éka"]


def test_split_keeps_string_values(spark):
    df = spark.createDataFrame([("r1", "01"), ("r2", "01"), ("r3", "B"), ("r4", None)], "id string, code string")
    out = os.path.join(tempfile.mkdtemp(prefix="veloscope-split-"), "split")
    counts = {r.value: r.n_rows for r in L.split_by_attribute(df, out, "code").collect()}
    assert counts == {"01": 2, "B": 1, None: 1}
    back = L.read_split(spark, out, T.StructType(df.schema.fields), "code")
    assert sorted((r.id, r.code) for r in back.collect()) == [("r1", "01"), ("r2", "01"), ("r3", "B"), ("r4", None)]


def test_per_area_files_merge_by_name(spark):
    rows = spark.createDataFrame([("A", "Kv", "Nord", 1), ("A", "Kv", "Nord", 2), ("B", "Kv", "Süd", 3)],
                                 "area_id string, country_slug string, area_name string, way_id long")
    out = os.path.join(tempfile.mkdtemp(prefix="veloscope-files-"), "files")
    L.write_area_files(rows, out, "cycle_network")
    L.write_area_files(rows.where(F.col("area_id") == "A"), out, "highways")
    schema = T.StructType([T.StructField("area_id", T.StringType()), T.StructField("way_id", T.LongType())])
    merged = out + "-merged"
    assert L.merge_layers(spark, out, "-cycle_network", schema, merged).count() == 3
    assert spark.read.parquet(merged).count() == 3
    assert L.merge_layers(spark, out, "-highways", schema, merged + "-2").count() == 2


def test_geojson_lines(spark):
    df = spark.createDataFrame([("A", 7, [[(0.0, 1.0), (2.0, 3.0)]])],
                               "area_id string, way_id long, geometry array<array<struct<x:double,y:double>>>")
    line = json.loads(L.geojson_lines(df).first().value)
    assert line["geometry"] == {"type": "MultiLineString", "coordinates": [[[0.0, 1.0], [2.0, 3.0]]]}
    assert line["properties"] == {"area_id": "A", "way_id": 7}


def test_regions_round_trip_through_geojson_lines(spark, sf01):
    from veloscope.sources import regions as R
    regions = R.scan_boundaries(spark, os.path.join(sf01, "nuts_regions.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="veloscope-geojson-"), "regions")
    L.write_geojson_lines(regions, out, "MultiPolygon")
    back = R.scan_boundaries_geojson(spark, out)
    assert sorted(back.collect()) == sorted(regions.collect())
    missing = R.scan_boundaries_geojson(spark, os.path.join(out, "absent"))
    assert missing.count() == 0 and missing.columns == regions.columns


def test_polygon_feature_becomes_multipolygon(spark):
    from veloscope.sources import regions as R
    out = os.path.join(tempfile.mkdtemp(prefix="veloscope-geojson-"), "one")
    os.makedirs(out)
    # A made-up region as a single Polygon feature.
    feature = {"type": "Feature", "properties": {"NUTS_ID": "XZ1", "CNTR_CODE": "XZ", "NAME_LATN": "Ödland"},
               "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}
    with open(os.path.join(out, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps(feature) + "\n")
    row = R.scan_boundaries_geojson(spark, out).first()
    assert row.NAME_LATN == "Ödland"
    assert [[[(p.x, p.y) for p in ring] for ring in poly] for poly in row.geometry] == [
        [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]]]


def test_place_list_from_json(spark):
    from veloscope.sources.places import place_list_from_json
    folder = tempfile.mkdtemp(prefix="veloscope-places-")
    # A made-up catalog in the JSON shape: catalog -> country -> names or [name, id].
    doc = {"eu": {"Kavelmoa": ["Nážikaţa", ["Rijklotra-Øő", "R3804389"]], "Önnistan": ["MARRIJK"]},
           "non_eu": {"Velgenland": [["Åsgorsate", "R11277585"]]}}
    with open(os.path.join(folder, "places.json"), "w", encoding="utf-8") as fh:
        json.dump(doc, fh, ensure_ascii=False, indent=1)
    rows = sorted(tuple(r) for r in place_list_from_json(spark, folder).collect())
    assert rows == [("eu", "Kavelmoa", "Nážikaţa", None), ("eu", "Kavelmoa", "Rijklotra-Øő", "R3804389"),
                    ("eu", "Önnistan", "MARRIJK", None), ("non_eu", "Velgenland", "Åsgorsate", "R11277585")]


def test_wide_names_that_differ_in_case_stay_apart(spark):
    summary = spark.createDataFrame([("A",), ("B",)], "area_id string")
    breakdown = spark.createDataFrame(
        [("A", "surface-track-asphalt", 1.0), ("A", "surface-track-Asphalt", 2.0), ("B", "type-track-bidirectional", 3.0)],
        "area_id string, metric string, km double")
    wide = X.wide_summary(summary, breakdown, X.metric_names(breakdown)).orderBy("area_id")
    assert wide.columns == ["area_id", "type-track-bidirectional", "surface-track-Asphalt", "surface-track-asphalt~2"]
    assert [tuple(r) for r in wide.collect()] == [("A", None, 2.0, 1.0), ("B", 3.0, None, None)]


def test_area_without_summary_empties_its_file_and_ids_keep_their_zeros(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="veloscope-csv-"), "csv")
    areas = spark.createDataFrame([("01", "Kv"), ("02", "Kv")], "area_id string, country string")
    lines = areas.select("*", F.lit('City,"Local Roads"').alias("header"), F.lit("x,").alias("line"))
    X.write_area_summaries(lines, out, areas)
    assert {r.area_id for r in X.read_area_summaries(spark, out).collect()} == {"01", "02"}
    X.write_area_summaries(lines.where("area_id = '01'"), out, areas)
    files = X.read_area_summaries(spark, out)
    assert [r.area_id for r in files.collect()] == ["01"]
    # A column that is present but empty is kept, without a value.
    assert [tuple(r) for r in X.merge_summaries(files).collect()] == [("01", "Local Roads", None)]
