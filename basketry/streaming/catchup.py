"""The live window job for a topic with a backlog.

A stream with one trigger per ten minutes of the topic needs thousands of
triggers to read a month.  This one takes whatever its source hands over,
judges every ten-minute slice in it under the slice's own watermark, and
stores the windows that one trigger per slice would have stored.  How the
source cuts the topic, and where the job stops and starts again, change
nothing: a small progress table remembers the greatest event time and how
much of the last slice has been read.

Every table of a trigger lies in a folder of its own number, so a trigger that
runs again after a stop replaces what it wrote before.  Events that came too
late for some of their windows are kept as a table, so their count covers the
whole life of the job.

Broker times are expected to grow from trigger to trigger, as they do in a
topic; a message from an older slice is judged by the slices before its own
that the progress table still tells apart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.money import money_sum
from basketry.session import ensure_utc
from basketry.sources import messages as msg
from basketry.sources.files import exists
from basketry.streaming import live, replay

PROGRESS_SCHEMA = "interval long, chunk long, n long, max_time timestamp"
LATE_SCHEMA = "msg_offset long, purchased_at timestamp, windows_counted int, windows_dropped int"


def _progress_before(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """What earlier triggers have read: the chunks of their last slice, and one row for all before it."""
    earlier = [b for b in live.numbered_folders(f"{store}/progress", "batch_id") if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{store}/progress/batch_id={earlier[-1]}")


def _progress_after(before: DataFrame, batches: DataFrame, judged: DataFrame) -> DataFrame:
    counts = batches.groupBy("interval", "chunk").agg(F.count(F.lit(1)).alias("n"))
    times = judged.groupBy("interval", "chunk").agg(F.max("purchased_at").alias("max_time"))
    chunks = before.unionByName(counts.join(times, ["interval", "chunk"], "left"))
    last = F.col("interval") == F.lit(chunks.agg(F.max("interval")).first()[0])
    return (chunks.groupBy(last.alias("_last"), F.when(last, F.col("chunk")).otherwise(F.lit(0)).alias("chunk"))
                  .agg(F.max("interval").alias("interval"), F.sum("n").alias("n"), F.max("max_time").alias("max_time"))
                  .select("interval", "chunk", F.when(F.col("_last"), F.col("n")).otherwise(F.lit(0)).alias("n"), "max_time"))


def _add_to_stored(counted: DataFrame, stored: DataFrame) -> DataFrame:
    """New totals of the windows in ``counted``."""
    keys = ["product_category", "window_start"]
    columns = [*keys, "window_end", "cnt", "total_amount", "total_quantity"]
    known = stored.join(counted.select(keys), keys, "left_semi")
    return (counted.select(columns).unionByName(known.select(columns)).groupBy(*keys, "window_end")
            .agg(F.sum("cnt").alias("cnt"), money_sum(F.col("total_amount")).alias("total_amount"),
                 F.sum("total_quantity").alias("total_quantity")))


def _sink(products: DataFrame, store: str, max_per_slice: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        folder = f"batch_id={batch_id}"
        before = _progress_before(spark, store, batch_id)
        seen = before.groupBy("interval").agg(F.sum("n").alias("seen"))
        batches = replay.assign_batches(batch, f"{store}/numbered/{folder}", max_per_batch=max_per_slice, seen=seen)
        events = live.categorise(msg.purchase_events(batch), products)
        judged = replay.batch_watermarks(events, batches, earlier=before).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            windows = replay.window_contributions(judged)
            msg.rejected_messages(batch).write.mode("overwrite").parquet(f"{store}/rejects/{folder}")
            replay.dropped_events(windows).write.mode("overwrite").parquet(f"{store}/late/{folder}")
            _progress_after(before, batches, judged).coalesce(1).write.mode("overwrite").parquet(f"{store}/progress/{folder}")
            stored = live.current_windows(spark, store, before=batch_id, last=batch_id - 1)
            live.store_windows(_add_to_stored(replay.replay_windows(windows), stored), store, batch_id)
        finally:
            judged.unpersist()
    return sink


def start(stream: DataFrame, products: DataFrame, store: str, checkpoint: str, *,
          trigger: dict | None = None, max_per_slice: int = replay.MAX_PER_BATCH) -> StreamingQuery:
    """Start the job on a topic stream; by default it stops once it has read all there is.

    ``live.current_windows``, ``live.current_rollup`` and ``late_events`` read its tables.
    """
    ensure_utc(stream.sparkSession)
    return (stream.writeStream.foreachBatch(_sink(products, store, max_per_slice))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def late_events(spark: SparkSession, store: str) -> DataFrame:
    """Every event kept out of at least one of its windows since the job first started."""
    if not exists(f"{store}/late"):
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(LATE_SCHEMA).parquet(f"{store}/late").select("msg_offset", "purchased_at", "windows_counted", "windows_dropped")
