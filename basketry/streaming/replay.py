"""Judge many ten-minute slices of the purchase topic at once.

The live job reads the topic in micro-batches; its result depends on the
batch boundaries because the watermark only moves between batches.  A trigger
that has a backlog to work off can give the result of one trigger per slice
once the boundaries are fixed:

* batch k holds the messages whose broker time falls in the k-th trigger
  interval since the epoch, cut into chunks of at most ``max_per_batch``
  messages in offset order (empty intervals run no batch);
* a batch's watermark is the greatest event time of all earlier batches
  minus the delay;
* an event counts in those of its windows whose end is later than its
  batch's watermark and is dropped from the others.

Only intervals with more than ``max_per_batch`` messages need ranking, so
the usual case costs one aggregate; those that do are numbered with the
range-partitioned numbering (no interval is ranked by a single task).  The
per-batch watermark table has one row per batch.  ``seen`` and ``earlier``
carry on from what was judged before, which may end in the middle of a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.money import money_sum
from basketry.operators.numbering import with_serial

TRIGGER_MICROS = 600_000_000          # ten-minute trigger
DELAY = "10 minutes"
MAX_PER_BATCH = 10_000


def assign_batches(messages: DataFrame, scratch: str, trigger_micros: int = TRIGGER_MICROS,
                   max_per_batch: int = MAX_PER_BATCH, seen: DataFrame | None = None) -> DataFrame:
    """msg_offset -> (interval, chunk) of the micro-batch that reads it.

    ``scratch`` is a folder for numbering the messages of crowded intervals;
    ``seen`` (interval, seen) counts the messages judged before.
    """
    tagged = messages.select(
        "msg_offset",
        F.floor(F.unix_micros("msg_ts") / F.lit(trigger_micros)).alias("interval"))
    sizes = tagged.groupBy("interval").agg(F.count(F.lit(1)).alias("_n"))
    before = F.lit(0).cast("long")
    if seen is not None:
        sizes, before = sizes.join(seen, "interval", "left"), F.coalesce("seen", before)
    sizes = sizes.withColumn("_seen", before)
    fits = F.col("_n") + F.col("_seen") <= max_per_batch
    if sizes.where(~fits).isEmpty():
        return tagged.withColumn("chunk", F.lit(0).cast("long"))
    with_size = tagged.join(sizes, "interval")
    small = with_size.where(fits).select(
        "msg_offset", "interval", F.lit(0).cast("long").alias("chunk"))
    crowded = with_size.where(~fits).select("msg_offset", "interval", "_seen")
    numbered = with_serial(crowded, ["interval", "msg_offset"], "_g", scratch)
    firsts = numbered.groupBy("interval").agg(F.min("_g").alias("_first"))
    large = (numbered.join(firsts, "interval")
                     .select("msg_offset", "interval",
                             F.floor((F.col("_g") - F.col("_first") + F.col("_seen")) / F.lit(max_per_batch))
                              .cast("long").alias("chunk")))
    return small.unionByName(large)


def batch_watermarks(events: DataFrame, batches: DataFrame, delay: str = DELAY,
                     earlier: DataFrame | None = None) -> DataFrame:
    """Events with the watermark their micro-batch runs under (null in the first batch).

    ``earlier`` (interval, chunk, max_time) has the greatest event times judged before.
    """
    ev = events.join(batches, "msg_offset")
    times = ev.select("interval", "chunk", F.col("purchased_at").alias("max_time"))
    if earlier is not None:
        times = times.unionByName(earlier.select(times.columns))
    per_batch = times.groupBy("interval", "chunk").agg(F.max("max_time").alias("_max_t"))
    # One row per micro-batch: a running maximum over earlier batches.
    preceding = Window.orderBy("interval", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "interval", "chunk",
        (F.max("_max_t").over(preceding) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    return ev.join(marks, ["interval", "chunk"])


def window_contributions(events: DataFrame, window: str = "1 hour",
                         slide: str = "10 minutes") -> DataFrame:
    """Each (event, window) pair with ``counted``: the window was still open."""
    w = F.window("purchased_at", window, slide)
    return (events.select("*", w.alias("w"))
                  .select("*", (F.col("watermark").isNull()
                                | (F.col("w.end") > F.col("watermark"))).alias("counted")))


def replay_windows(contributions: DataFrame) -> DataFrame:
    """The stored window table: counted contributions per category and window."""
    return (contributions.where("counted")
            .groupBy(F.col("w.start").alias("window_start"), "product_category")
            .agg(F.max("w.end").alias("window_end"),
                 F.count(F.lit(1)).alias("cnt"),
                 money_sum(F.col("price_at_time")).alias("total_amount"),
                 F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
            .select("product_category", "window_start", "window_end", "cnt", "total_amount",
                    "total_quantity", F.current_timestamp().alias("processed_at")))


def dropped_events(contributions: DataFrame) -> DataFrame:
    """Events left out of at least one window, with counted and dropped window numbers."""
    per_event = contributions.groupBy("msg_offset").agg(
        F.first("purchased_at").alias("purchased_at"),
        F.sum(F.col("counted").cast("int")).cast("int").alias("windows_counted"),
        F.count(F.lit(1)).cast("int").alias("_all"))
    return (per_event.withColumn("windows_dropped", (F.col("_all") - F.col("windows_counted"))
                                 .cast("int"))
                     .where(F.col("windows_dropped") > 0)
                     .select("msg_offset", "purchased_at", "windows_counted", "windows_dropped"))
