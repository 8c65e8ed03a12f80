"""Stored, resumable measurement runs.

A run measures a work list of areas in four stages: ``boundary`` (the area layer),
``highways`` (the clipped, measured road network), ``facilities`` (the cycle network layer)
and ``summary`` (one indicator row per area plus its breakdown). Every stage

1. lists the areas of the work list without a committed status for that stage
   (:func:`pending_areas`; stored results never expire unless ``overwrite`` is set),
2. computes those areas only and writes their rows into a new *batch* folder of the stage's
   layer, partitioned by country slug, and
3. commits one status row per area, last.

Readers only see layer rows whose ``(area_id, batch)`` is the latest committed status of
that area, so a stage stopped half-way leaves an orphan batch nobody reads, a rerun
recomputes exactly the unfinished areas, and running again changes nothing. Nothing is
looped over areas on the driver: each stage is one distributed plan over all its areas.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, Settings
from ..functions.boundaries import boundary_fault
from ..functions.text import ascii_slug
from ..operators import aggregates as A
from ..operators import facilities as FAC
from ..schemas import AREAS, FACILITIES, HIGHWAYS, SUMMARY
from ..session import materialize
from ..sources import layers as L
from . import export as X
from . import network as N
from . import summary as S

STAGES = ("boundary", "highways", "facilities", "summary")

STATUS = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("status", T.StringType()),
])
BREAKDOWN = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("km", T.DoubleType()),
])
# Stage whose commit makes each layer's rows visible.
LAYER_STAGE = {"boundaries": "boundary", "highways": "highways", "cycle_network": "facilities",
               "summary": "summary", "breakdown": "summary"}
LAYER_SCHEMA = {"boundaries": AREAS, "highways": HIGHWAYS, "cycle_network": FACILITIES,
                "summary": SUMMARY, "breakdown": BREAKDOWN}
# Outcomes counted per stage, zero counts included.
OUTCOMES = (("boundary", ("downloaded", "skipped", "failed")),
            ("network", ("processed", "empty", "skipped", "failed")))
_PARTS = {"country_slug": T.StringType(), "batch": T.StringType()}


def new_batch_id(after: str | None = None) -> str:
    """A batch id that sorts behind ``after``: zero-padded epoch milliseconds, then a random suffix.

    Where the clock is behind the one that made ``after``, counting goes on from there.
    """
    number = max(int(time.time() * 1000), int(after.split("-")[0]) + 1 if after else 0)
    return f"{number:015d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Store:
    """The folder of one measurement's stored layers, statuses and CSV exports."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- statuses ---------------------------------------------------------------------------
    def status_rows(self) -> DataFrame:
        """Every committed status row: stage, batch, area_id, country, status."""
        full = T.StructType(list(STATUS.fields) + [T.StructField("stage", T.StringType()),
                                                   T.StructField("batch", T.StringType())])
        path = self.path("status")
        if not L.path_exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path)

    def committed(self, stage: str) -> DataFrame:
        """The latest committed status of every area at ``stage``: area_id, country, status, batch."""
        rows = self.status_rows().where(F.col("stage") == stage)
        latest = rows.groupBy("area_id").agg(F.max_by(F.struct("country", "status", "batch"), "batch").alias("s"))
        return latest.select("area_id", "s.country", "s.status", "s.batch")

    def finished(self, stage: str) -> DataFrame:
        """area_id of every area that is done at ``stage``; failed ones are to be tried again."""
        return self.committed(stage).where("status <> 'failed'").select("area_id")

    def next_batch(self) -> str:
        """The id of a new batch, which sorts behind all committed ones."""
        return new_batch_id(self.status_rows().agg(F.max("batch")).first()[0])

    def commit(self, stage: str, batch: str, statuses: DataFrame) -> None:
        """Append the status rows of one stage batch; the batch's layer rows become visible."""
        (statuses.select("area_id", "country", "status")
         .withColumn("stage", F.lit(stage)).withColumn("batch", F.lit(batch))
         .coalesce(1)
         .write.mode("append").partitionBy("stage", "batch").parquet(self.path("status")))

    # -- outcomes of runs -------------------------------------------------------------------
    def record(self, name: str, rows: DataFrame) -> None:
        """Store the table ``name`` of the latest run; those of earlier runs stay as they are."""
        last = max(L.list_dir_names(self.spark, self.path(name)), default=None)
        rows.write.parquet(f"{self.path(name)}/{new_batch_id(last)}")

    def recorded(self, name: str) -> DataFrame:
        """The table ``name`` as the latest finished run left it."""
        runs = [n for n in L.list_dir_names(self.spark, self.path(name))
                if L.path_exists(self.spark, f"{self.path(name)}/{n}/_SUCCESS")]
        return self.spark.read.parquet(f"{self.path(name)}/{max(runs)}")

    # -- layers -----------------------------------------------------------------------------
    def write_layer(self, name: str, rows: DataFrame, batch: str, country: DataFrame | None = None) -> None:
        """Write a stage's rows into a new batch folder of layer ``name``, partitioned by country slug.

        ``rows`` must carry area_id; the country comes from ``rows.country`` or, when absent,
        from ``country`` (area_id, country).
        """
        schema = LAYER_SCHEMA[name]
        if "country" not in rows.columns or name in ("highways", "cycle_network", "breakdown"):
            rows = rows.join(country.select("area_id", "country"), "area_id")
        out = (rows.withColumn("country_slug", ascii_slug(F.col("country")))
               .select(*schema.fieldNames(), "country_slug")
               .withColumn("batch", F.lit(batch)))
        # A country's rows come together, and adaptive execution splits large countries by size.
        (out.hint("rebalance", "country_slug")
         .write.mode("append").partitionBy("country_slug", "batch").parquet(self.path(name)))

    def stored(self, name: str) -> DataFrame:
        """All batches of a layer, committed or not, with country_slug and batch columns."""
        return L.read_partitioned(self.spark, self.path(name), LAYER_SCHEMA[name], _PARTS)

    def layer(self, name: str, country_slugs: list[str] | None = None) -> DataFrame:
        """The visible rows of a layer: those of each area's latest committed batch."""
        rows = self.stored(name)
        if country_slugs is not None:
            rows = rows.where(F.col("country_slug").isin(*country_slugs))
        visible = self.committed(LAYER_STAGE[name]).select("area_id", "batch")
        return rows.join(visible, ["area_id", "batch"], "left_semi")


def pending_areas(store: Store, areas: DataFrame, overwrite: bool = False) -> DataFrame:
    """stage, area_id of every area of the work list that is not finished at that stage."""
    ids = areas.select("area_id")
    out = []
    for stage in STAGES:
        todo = ids if overwrite else ids.join(store.finished(stage), "area_id", "left_anti")
        out.append(todo.select(F.lit(stage).alias("stage"), "area_id"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def _pending(store: Store, areas: DataFrame, stage: str, overwrite: bool) -> DataFrame:
    """The areas still to do at ``stage``, frozen: later commits must not change the list."""
    todo = areas if overwrite else areas.join(store.finished(stage), "area_id", "left_anti")
    return materialize(todo, f"pending-{stage}")


def _has_rows(df: DataFrame) -> bool:
    return bool(df.limit(1).count())


@dataclass
class RunResult:
    """What a run leaves: the stored summary of its areas and the statuses of this run."""

    summary: DataFrame
    breakdown: DataFrame
    statuses: DataFrame


def run_measurement(store: Store, areas: DataFrame, roads: DataFrame, run_ts: _dt.datetime,
                    overwrite: bool = False, stop_after: str | None = None,
                    settings: Settings = DEFAULT, highways: DataFrame | None = None) -> RunResult:
    """Measure ``areas`` (the AREAS columns) against ``roads`` (LineString roads with tags), resumably.

    Returns the committed summary and breakdown rows of the work list, and per stage the
    status of every area in this run: 'downloaded', 'skipped' or 'failed' at the boundary stage,
    'processed', 'empty', 'skipped' or 'failed' at the others. An area with a faulty boundary
    fails alone, and later runs try it again. ``stop_after`` ends the run after the named stage
    (used to hand a run over between jobs). ``highways`` holds the clipped, measured roads of the areas
    where they are known already; ``roads`` is not read then.
    """
    work = areas.select("area_id", "country")
    statuses = []

    def skipped(stage: str, todo: DataFrame) -> DataFrame:
        return (work.join(todo.select("area_id"), "area_id", "left_anti")
                .select("area_id", "country", F.lit(stage).alias("stage"), F.lit("skipped").alias("status")))

    # Boundary stage: store new areas; stored areas keep their stored download date.
    todo = _pending(store, areas, "boundary", overwrite)
    if _has_rows(todo):
        batch = store.next_batch()
        store.write_layer("boundaries", todo, batch)
        sound = boundary_fault(F.col("geometry")).isNull()
        store.commit("boundary", batch, todo.select(
            "area_id", "country", F.when(sound, "downloaded").otherwise("failed").alias("status")))
    statuses.append(_this_run(store, "boundary", todo))
    statuses.append(skipped("boundary", todo))
    stored_areas = (store.layer("boundaries").join(work.select("area_id"), "area_id", "left_semi")
                    .select(*AREAS.fieldNames()))
    if stop_after == "boundary":
        return _result(store, work, statuses)

    # Highway stage: clip and measure the pending areas' roads.
    todo = _pending(store, stored_areas, "highways", overwrite)
    if _has_rows(todo):
        batch = store.next_batch()
        if highways is None and not hasattr(roads, "scratch_path"):
            # Read several times, so roads that are not stored yet would be assembled anew each time.
            roads = materialize(roads, "roads")
        hw = N.highway_network(todo, roads, settings) if highways is None else highways
        store.write_layer("highways", hw, batch, country=todo)
        written = store.stored("highways").where(F.col("batch") == batch).select("area_id").distinct()
        status = (todo.select("area_id", "country", "geometry")
                  .join(written.withColumn("has", F.lit(True)), "area_id", "left")
                  .select("area_id", "country",
                          F.when(F.col("has"), F.lit("processed"))
                          .when(boundary_fault(F.col("geometry")).isNotNull(), F.lit("failed"))
                          .otherwise(F.lit("empty")).alias("status")))
        store.commit("highways", batch, status)
    statuses.append(_this_run(store, "highways", todo))
    statuses.append(skipped("highways", todo))
    if stop_after == "highways":
        return _result(store, work, statuses)

    # Facility stage: the cycle network layer, from the stored highways.
    todo = _pending(store, stored_areas, "facilities", overwrite)
    if _has_rows(todo):
        batch = store.next_batch()
        hw = store.layer("highways").join(todo.select("area_id"), "area_id", "left_semi")
        fac = FAC.extract_facilities(hw, with_geometry=True)
        store.write_layer("cycle_network", fac, batch, country=todo)
        store.commit("facilities", batch, _road_status(store, todo))
    statuses.append(_this_run(store, "facilities", todo))
    statuses.append(skipped("facilities", todo))
    if stop_after == "facilities":
        return _result(store, work, statuses)

    # Summary stage: indicator rows and breakdowns, stored and exported per area.
    todo = _pending(store, stored_areas, "summary", overwrite)
    if _has_rows(todo):
        batch = store.next_batch()
        ids = todo.select("area_id")
        hw = store.layer("highways").join(ids, "area_id", "left_semi")
        fac = store.layer("cycle_network").join(ids, "area_id", "left_semi")
        summary = S.area_summary(todo, hw, fac, run_ts)
        breakdown = A.summary_breakdown(fac)
        store.write_layer("summary", summary, batch)
        store.write_layer("breakdown", breakdown, batch, country=todo)
        new_summary = store.stored("summary").where(F.col("batch") == batch).drop("batch")
        new_breakdown = store.stored("breakdown").where(F.col("batch") == batch).drop("batch")
        X.write_area_summaries(X.summary_lines(new_summary, new_breakdown), store.path("summary_csv"), todo)
        store.commit("summary", batch, _road_status(store, todo))
    statuses.append(_this_run(store, "summary", todo))
    statuses.append(skipped("summary", todo))
    return _result(store, work, statuses)


def _road_status(store: Store, todo: DataFrame) -> DataFrame:
    """The committed highway status of each area; 'empty' without one."""
    hw = store.committed("highways").select("area_id", F.col("status").alias("hw"))
    return (todo.select("area_id", "country").join(hw, "area_id", "left")
            .select("area_id", "country",
                    F.coalesce("hw", F.lit("empty")).alias("status")))


def _this_run(store: Store, stage: str, todo: DataFrame) -> DataFrame:
    committed = store.committed(stage).select("area_id", "status")
    return (todo.select("area_id", "country").join(committed, "area_id", "left")
            .select("area_id", "country", F.lit(stage).alias("stage"),
                    F.coalesce(F.col("status"), F.lit("failed")).alias("status")))


def _result(store: Store, work: DataFrame, statuses: list[DataFrame]) -> RunResult:
    ids = work.select("area_id")
    summary = store.layer("summary").join(ids, "area_id", "left_semi").select(*SUMMARY.fieldNames())
    breakdown = store.layer("breakdown").join(ids, "area_id", "left_semi").select(*BREAKDOWN.fieldNames())
    all_status = statuses[0]
    for s in statuses[1:]:
        all_status = all_status.unionByName(s)
    return RunResult(summary=summary, breakdown=breakdown, statuses=all_status)


def area_statuses(store: Store, areas: DataFrame) -> DataFrame:
    """area_id, area_kind, country, name, status, reason, n_roads of every area of a stored run.

    ``reason`` says what is wrong with the boundary of a failed area.
    """
    roads = store.layer("highways").groupBy("area_id").agg(F.count("*").alias("n_roads"))
    return (areas.join(store.committed("highways").select("area_id", "status"), "area_id")
            .join(roads, "area_id", "left")
            .select("area_id", "area_kind", "country", "name", "status",
                    boundary_fault(F.col("geometry")).alias("reason"),
                    F.coalesce("n_roads", F.lit(0)).cast("bigint").alias("n_roads")))


def place_statuses(resolved: DataFrame, failures: DataFrame, statuses: DataFrame) -> DataFrame:
    """country, name, area_id, status and reason of every catalog place in a run.

    A place is 'downloaded' if the run stored its area, 'skipped' if that was stored before, and
    'failed' if it has no boundary (``failures`` has the reasons) or a faulty one. ``statuses`` are those
    of the run's areas.
    """
    boundary = statuses.where("stage = 'boundary'").select("area_id", "status")
    reasons = failures.select("country", "name", "reason")
    return (resolved.select("country", "name", F.col("osm_id").alias("area_id"))
            .join(boundary, "area_id", "left").join(reasons, ["country", "name"], "left")
            .withColumn("status", F.coalesce("status", F.lit("failed")))
            .select("country", "name", "area_id", "status",
                    F.when(F.col("status") == "failed", F.coalesce("reason", F.lit("faulty_boundary"))).alias("reason")))


def status_counts(place_status: DataFrame, area_status: DataFrame) -> DataFrame:
    """country, stage, status, n with zero counts: boundary outcomes per place, network per area.

    ``place_status`` holds country, status ('downloaded', 'skipped' or 'failed') per catalog
    entry; ``area_status`` holds country, status ('processed', 'empty', 'skipped' or
    'failed') per area.
    """
    grid = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(status).alias("status"))
                     for stage, names in OUTCOMES for status in names])
    counted = (place_status.select("country", F.lit("boundary").alias("stage"), "status")
               .unionByName(area_status.select("country", F.lit("network").alias("stage"), "status"))
               .groupBy("country", "stage", "status").agg(F.count(F.lit(1)).alias("n")))
    countries = place_status.select("country").unionByName(area_status.select("country")).distinct()
    return (countries.select("country", F.explode(grid).alias("g")).select("country", "g.*")
            .join(counted, ["country", "stage", "status"], "left")
            .select("country", "stage", "status", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
