"""The live window job.

topic -> decode -> (delete markers and malformed messages to a rejects
folder) -> fill event time -> category of the current product ->
10-minute watermark -> sliding one-hour windows every ten minutes per
category -> ``update`` output every trigger -> window store and rollups.

The window store is written per micro-batch under ``batch_id=N`` and read
through ``latest_version`` (newest batch per category and window wins), so
a replayed micro-batch overwrites its own folder and never doubles a window.
Every ``SNAPSHOT_EVERY`` batches the current table is also written as a
snapshot; readers take the newest snapshot plus the deltas after it, so a
refresh reads a bounded amount of data however long the stream has run.
After every non-empty batch the four rollups are recomputed over all
current windows -- never by adding emitted totals, which are running totals
and would double count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from basketry.functions.money import money_sum
from basketry.operators import windows as W
from basketry.session import ensure_utc
from basketry.sources import messages as msg
from basketry.sources.files import exists, open_path

WATERMARK = "10 minutes"
TRIGGER = "10 minutes"
SNAPSHOT_EVERY = 50


def categorise(events: DataFrame, products: DataFrame) -> DataFrame:
    """Stream-static join to the current products; unknown products are 'Unknown'."""
    dim = products.select("product_id", F.col("category").alias("_cat"))
    return (events.join(dim, "product_id", "left")
                  .withColumn("product_category", F.coalesce("_cat", F.lit("Unknown")))
                  .drop("_cat"))


def windowed(stream: DataFrame, products: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Running per-window totals of a purchase stream."""
    events = categorise(msg.purchase_events(stream), products)
    return (events.withWatermark("purchased_at", watermark)
                  .groupBy(F.window("purchased_at", W.WINDOW, W.SLIDE).alias("w"),
                           "product_category")
                  .agg(F.count(F.lit(1)).alias("cnt"),
                       money_sum(F.col("price_at_time")).alias("total_amount"),
                       F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
                  .select("product_category", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "cnt",
                          "total_amount", "total_quantity"))


def numbered_folders(folder: str, prefix: str) -> list[int]:
    """Numbers N of the sub-folders named ``prefix=N`` (none when the folder is absent)."""
    from pyarrow import fs

    filesystem, base = open_path(folder)
    if filesystem.get_file_info(base).type == fs.FileType.NotFound:
        return []
    infos = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
    return sorted(int(i.base_name.split("=", 1)[1]) for i in infos
                  if i.type == fs.FileType.Directory and i.base_name.startswith(prefix + "="))


WINDOW_STORE_COLUMNS = ["product_category", "window_start", "window_end", "cnt",
                        "total_amount", "total_quantity", "processed_at"]
WINDOW_STORE_SCHEMA = ("product_category string, window_start timestamp, window_end timestamp, cnt long, "
                       "total_amount double, total_quantity long, processed_at timestamp")


def newest_snapshot(store: str, before: int | None = None) -> int:
    """Batch of the newest finished snapshot, maybe only of those before a batch; -1 when there is none.

    A stop can leave a half-written snapshot, which lacks the mark of a finished write.
    """
    folder = f"{store}/windows_snapshot"
    for upto in reversed(numbered_folders(folder, "upto")):
        if (before is None or upto < before) and exists(f"{folder}/upto={upto}/_SUCCESS"):
            return upto
    return -1


def current_windows(spark: SparkSession, store: str, before: int | None = None,
                    last: int | None = None) -> DataFrame:
    """The stored window table: the newest emission per category and window.

    ``before`` leaves out snapshots from that batch on, so that they can be written anew;
    ``last`` is the last batch to read, all when absent.  A store without batches has no rows.
    """
    upto = newest_snapshot(store, before)
    deltas = [b for b in numbered_folders(f"{store}/windows", "batch_id")
              if b > upto and (last is None or b <= last)]
    parts = [spark.createDataFrame([], WINDOW_STORE_SCHEMA).withColumn("batch_id", F.lit(-1))]
    if deltas:
        parts.append(spark.read.option("basePath", f"{store}/windows")
                     .parquet(*[f"{store}/windows/batch_id={b}" for b in deltas])
                     .select(*WINDOW_STORE_COLUMNS, "batch_id"))
    if upto >= 0:
        parts.append(spark.read.parquet(f"{store}/windows_snapshot/upto={upto}")
                     .select(*WINDOW_STORE_COLUMNS, F.lit(upto).alias("batch_id")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    newest = Window.partitionBy("product_category", "window_start").orderBy(
        F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
                .select(*WINDOW_STORE_COLUMNS))


def snapshot_windows(spark: SparkSession, store: str, batch_id: int) -> None:
    """Write the current window table as the snapshot up to ``batch_id``."""
    (current_windows(spark, store, before=batch_id).write.mode("overwrite")
     .parquet(f"{store}/windows_snapshot/upto={batch_id}"))


ROLLUPS = {
    "top_categories": W.top_categories,
    "hourly_sales_patterns": W.hourly_sales_patterns,
    "weekly_sales_patterns": W.weekly_sales_patterns,
    "monthly_sales_trends": W.monthly_sales_trends,
}


def refresh_rollups(spark: SparkSession, store: str, batch_id: int) -> None:
    """Recompute the four rollups over all current windows, versioned by batch."""
    current = current_windows(spark, store).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, build in ROLLUPS.items():
            (build(current).withColumn("batch_id", F.lit(batch_id))
                           .write.mode("overwrite")
                           .parquet(f"{store}/rollups/{name}/batch_id={batch_id}"))
    finally:
        current.unpersist()


def current_rollup(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A rollup as of its newest refresh (only that version is read)."""
    versions = numbered_folders(f"{store}/rollups/{name}", "batch_id")
    if not versions:
        return ROLLUPS[name](current_windows(spark, store))
    return spark.read.parquet(f"{store}/rollups/{name}/batch_id={versions[-1]}").drop("batch_id")


def store_windows(changed: DataFrame, store: str, batch_id: int) -> None:
    """Store the changed windows of a batch, then refresh the rollups."""
    (changed.withColumn("processed_at", F.current_timestamp())
            .write.mode("overwrite")
            .parquet(f"{store}/windows/batch_id={batch_id}"))
    if batch_id - newest_snapshot(store, before=batch_id) >= SNAPSHOT_EVERY:
        snapshot_windows(changed.sparkSession, store, batch_id)
    refresh_rollups(changed.sparkSession, store, batch_id)


def upsert_windows(store: str):
    """foreachBatch sink of the running totals per window."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store_windows(batch, store, batch_id)
    return sink


def start(spark: SparkSession, stream: DataFrame, products: DataFrame, store: str,
          checkpoint: str, *, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the live job; returns the window query and the rejects query.

    ``trigger`` defaults to every ten minutes; tests and backfills pass
    ``{"availableNow": True}``.  The shuffle width of the state store is fixed
    by the first checkpoint, so set ``spark.sql.shuffle.partitions`` before
    the first start.
    """
    ensure_utc(spark)
    trig = trigger or {"processingTime": TRIGGER}
    products = products.select("product_id", "category").cache()
    windows_q = (windowed(stream, products).writeStream
                 .outputMode("update")
                 .foreachBatch(upsert_windows(store))
                 .option("checkpointLocation", f"{checkpoint}/windows")
                 .trigger(**trig)
                 .start())
    rejects_q = (msg.rejected_messages(stream)
                 .writeStream.format("parquet")
                 .option("checkpointLocation", f"{checkpoint}/rejects")
                 .trigger(**trig)
                 .start(f"{store}/rejects"))
    return [windows_q, rejects_q]


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the watermark kept out of closed windows, summed over recent progress."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) \
                else op.numRowsDroppedByWatermark
            total += value or 0
    return total
