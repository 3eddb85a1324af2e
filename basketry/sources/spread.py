"""Spread under-partitioned input before CPU-heavy parsing.

A landed table written as a few large files with one row group each scans
as fewer partitions than there are cores, and JSON parsing then runs on a
handful of threads.  When that happens the rows are spread over the
cluster's default parallelism first; an input that already has enough
partitions (the normal case at scale) is left alone, so no shuffle is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
