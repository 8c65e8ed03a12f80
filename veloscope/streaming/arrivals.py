"""The change feed in the order of its arrival, every change taken once.

Feeds deliver changes again, sometimes weeks later. A change counts if it arrives within a longest
delay after it was made, so once the feed has moved past that moment, no further delivery can count
and the change's id is forgotten: the state holds the changes of that period only, not of all time.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import layers as L

MAX_DELAY = _dt.timedelta(days=7)


def _counts_until(max_delay: _dt.timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros("changed_at") + int(max_delay / _dt.timedelta(microseconds=1)))


def earliest_deliveries(deliveries: DataFrame, max_delay: _dt.timedelta = MAX_DELAY) -> DataFrame:
    """The earliest timely delivery of every change_id in a table of deliveries.

    A delivery is timely if ``received_at`` is at most ``max_delay`` after ``changed_at``. Deliveries without
    one of both times are never timely.
    """
    earliest = F.min_by(F.struct(*deliveries.columns), "received_at").alias("delivery")
    return (deliveries.where(F.col("received_at") <= _counts_until(max_delay))
            .groupBy("change_id").agg(earliest).select("delivery.*"))


def first_deliveries(stream: DataFrame, max_delay: _dt.timedelta = MAX_DELAY) -> DataFrame:
    """The first timely delivery of every change_id in a stream of changes.

    Of several deliveries in one micro-batch any may be taken, so each micro-batch should hold the
    :func:`earliest_deliveries` only; ``received_at`` must grow from one micro-batch to the next.
    """
    timely = (stream.withColumn("clock", F.col("received_at")).withWatermark("clock", "0 seconds")
              .withColumn("counts_until", _counts_until(max_delay))
              .where(F.col("clock") <= F.col("counts_until")))
    # Time passes as deliveries come in, but an id is kept until its own last moment: the watermark of
    # the one column is compared with the other.
    return (timely.withMetadata("counts_until", timely.schema["clock"].metadata).drop("clock")
            .dropDuplicatesWithinWatermark(["change_id"]).drop("counts_until"))


def take_arrivals(spark: SparkSession, folder: str, arrivals: list[str], out: str,
                  max_delay: _dt.timedelta = MAX_DELAY) -> DataFrame:
    """Run arrival files through :func:`first_deliveries` into ``out`` and return all changes there.

    ``arrivals`` names Parquet files of ``folder`` in the order of their arrival, each a micro-batch of
    its own. Progress and state are kept in ``out/_checkpoint``, so a later call, after a stop anywhere,
    goes on behind the last finished file and neither loses nor repeats changes.
    """
    schema = spark.read.parquet(f"{folder}/{arrivals[0]}").schema
    for name in arrivals:
        # The source orders files by the time they were written, which copies lose, so it is shown one
        # arrival at a time and remembers those it has read. Braces make the path a pattern: an arrival that
        # a stop left half done is then read again by its own name, whichever is shown first.
        earliest = _stored_earliest(spark, f"{folder}/{name}", schema, f"{out}/earliest/{name}", max_delay)
        stream = spark.readStream.schema(schema).parquet(f"{out}/earliest/{{{name}}}/{earliest}")
        query = (first_deliveries(stream, max_delay).writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/changes")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{out}/changes")


def _stored_earliest(spark: SparkSession, arrival: str, schema: T.StructType, path: str,
                     max_delay: _dt.timedelta) -> str:
    """Store the earliest deliveries of an arrival file in a folder under ``path``, once; the folder's name."""
    for name in sorted(L.list_dir_names(spark, path)):
        if L.path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return name
    name = uuid.uuid4().hex[:8]
    earliest_deliveries(spark.read.schema(schema).parquet(arrival), max_delay).write.parquet(f"{path}/{name}")
    return name


# Reference SQL (DuckDB) of the first timely deliveries, over all arrival files as views.
FIRST_DELIVERIES_SQL = """
WITH deliveries AS (
  SELECT * FROM way_arrivals_a UNION ALL SELECT * FROM way_arrivals_b
  UNION ALL SELECT * FROM way_arrivals_c UNION ALL SELECT * FROM way_arrivals_d)
SELECT change_id, way_id, version, action, changeset, changed_at, received_at, tags, refs
FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS place
      FROM deliveries WHERE received_at <= changed_at + INTERVAL 7 DAY)
WHERE place = 1
"""
