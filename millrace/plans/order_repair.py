"""The fewest event rows to set aside so that a thread's time never runs backwards in arrival order.

The rows that stay are a longest non-decreasing subsequence. Where nothing that came before is later than anything that
comes after, a thread falls apart into pieces that are solved by themselves, in many tasks. A piece is
read once forwards, which tells how long a subsequence can be that ends with each row, and once
backwards, which picks one. Forwards, a task remembers only what rows still to come can reach, so its memory grows with how
late rows come, not with the length of a thread.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.chains import with_extremes
from millrace.plans.events import EventInputs
from millrace.sources.storage import materialize, new_run_dir, write_table

BUCKET_ROWS = 100_000  # rows of all threads whose arrival numbers one window covers
TRIMMED = 10_000


def _lengths(batches):
    """Adds ``length``, of the longest subsequence that ends with the row, to rows in order of piece and arrival."""
    piece, ends, settled = None, [], 0
    for batch in batches:
        found = []
        names = (batch.column(n).to_pylist() for n in ("threadId", "piece", "at", "after"))
        for thread, start, at, after in zip(*names, strict=True):
            if (thread, start) != piece:
                piece, ends, settled = (thread, start), [], 0
            place = bisect_right(ends, at)
            ends[place : place + 1] = [at]
            found.append(settled + place + 1)
            if len(ends) > TRIMMED and after is not None and (done := bisect_right(ends, after)) > TRIMMED // 2:
                del ends[:done]  # rows to come are no earlier, so these ends stay as they are
                settled += done
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=[*batch.schema.names, "length"])


def _left_out(batches):
    """The rows that the subsequence leaves out, from rows in order of piece and falling arrival."""
    piece = None
    for batch in batches:
        left = []
        names = (batch.column(n).to_pylist() for n in ("threadId", "piece", "at", "length", "longest"))
        for thread, start, at, length, longest in zip(*names, strict=True):
            if (thread, start) != piece:
                piece, wanted, latest = (thread, start), longest, None
            stays = length == wanted and (latest is None or at <= latest)
            if stays:
                wanted, latest = wanted - 1, at
            left.append(not stays)
        yield batch.filter(pa.array(left, pa.bool_()))


def rows_out_of_order(accepted: DataFrame) -> DataFrame:
    """``threadId, ingest_seq, eventId, occurredAt`` of one smallest set of rows whose loss puts every thread in order."""
    rows = accepted.select("threadId", "ingest_seq", "eventId", F.unix_micros("instant").alias("at")).distinct()
    bucket = F.floor(F.col("ingest_seq") / BUCKET_ROWS)
    seen = with_extremes(rows, "threadId", "ingest_seq", "at", bucket).withColumnRenamed("_after", "after")
    apart = F.col("_before").isNull() | (F.col("_before") <= F.least("at", "after"))
    seen = materialize(seen.withColumn("start", F.when(apart, F.col("ingest_seq"))).drop("_before"), job="order-repair")
    pieces = with_extremes(seen, "threadId", "ingest_seq", "start", bucket)
    pieces = pieces.select("threadId", "ingest_seq", "eventId", "at", "after", F.coalesce("start", "_before").alias("piece"))

    shape = "threadId string, ingest_seq bigint, eventId string, at bigint, after bigint, piece bigint"
    together = pieces.repartition("threadId", "piece").sortWithinPartitions("threadId", "piece", "ingest_seq")
    measured = materialize(together.mapInArrow(_lengths, f"{shape}, length bigint"), job="order-repair")
    longest = measured.groupBy("threadId", "piece").agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("rows"))
    broken = measured.join(longest.where("longest < rows").drop("rows"), ["threadId", "piece"])
    broken = broken.select(*measured.columns, "longest").repartition("threadId", "piece")
    broken = broken.sortWithinPartitions("threadId", "piece", F.desc("ingest_seq"))
    left = broken.mapInArrow(_left_out, f"{shape}, length bigint, longest bigint")
    return left.select("threadId", "ingest_seq", "eventId", F.timestamp_micros("at").alias("occurredAt"))


def repair_orders(accepted: DataFrame, path: str) -> DataFrame:
    """Write the rows taken out to ``path``; per thread its rows and how many were taken out."""
    write_table(rows_out_of_order(accepted), path)
    dropped = accepted.sparkSession.read.parquet(path).groupBy("threadId").agg(F.count(F.lit(1)).alias("dropped"))
    rows = accepted.select("threadId", "ingest_seq").distinct().groupBy("threadId").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(dropped, "threadId", "left").select("threadId", "rows", F.coalesce("dropped", F.lit(0)).alias("dropped"))


def thread_order_repair(spark: SparkSession, folder: str) -> DataFrame:
    return repair_orders(EventInputs(spark, folder).accepted, f"{new_run_dir(spark, 'order-repair')}/taken-out")
