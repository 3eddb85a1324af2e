"""Serial numbers over a total order without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition.  Here the rows are range-partitioned on the order and sorted
inside each partition; ``monotonically_increasing_id`` then counts rows in
that order within each partition (it is the partition index shifted left by
33 bits plus the row's position).  The numbered rows are written once to the
run folder so that both passes see the same partitions, and a tiny table of
per-partition counts (one row per partition) turns local positions into
global numbers.  Everything stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_serial(df: DataFrame, order: list[Column | str], out: str, scratch: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33) + 1
    numbered = (df.repartitionByRange(n, *order)
                  .sortWithinPartitions(*order)
                  .select("*", pid.alias("_pid"), local.alias("_local")))
    numbered.write.mode("overwrite").parquet(scratch)
    stored = spark.read.parquet(scratch)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this small window is cheap.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.sum("_n").over(before).alias("_before"))
    return (stored.join(F.broadcast(offsets), "_pid")
                  .withColumn(out, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local"))
                  .drop("_pid", "_local", "_before"))
