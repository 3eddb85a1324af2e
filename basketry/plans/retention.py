"""Nightly clean-up of the windows and rollups that the live job leaves behind.

Every table is kept in numbered versions, of which readers take the newest
finished one.  The clean-up writes the rows that are still alive as the next
version, so readers never see a half-cleaned table and a stopped run is simply
repeated.  What it writes is bounded by the lifetimes, not by the age of the
job.  Superseded versions can be left to the storage's own expiry rule.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.timeparts import utc_month
from basketry.session import ensure_utc
from basketry.sources.files import exists
from basketry.streaming.live import numbered_folders

#: Time that a row's life counts from, and days it lasts.
LIFETIMES = {
    "purchases_hourly": ("window_end", 30),
    "top_categories": ("updated_at", 90),
    "hourly_sales_patterns": ("updated_at", 90),
    "weekly_sales_patterns": ("updated_at", 90),
    "monthly_sales_trends": ("updated_at", 365),
}


def newest_version(store: str, name: str) -> int:
    """Number of the newest finished version of a table; -1 when there is none."""
    folder = f"{store}/{name}"
    return next((n for n in reversed(numbered_folders(folder, "version")) if exists(f"{folder}/version={n}/_SUCCESS")), -1)


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{name}/version={newest_version(store, name)}")


def store_table(rows: DataFrame, store: str, name: str) -> None:
    """Write ``rows`` as the next version of a table."""
    rows.write.mode("overwrite").parquet(f"{store}/{name}/version={newest_version(store, name) + 1}")


def _month(name: str) -> Column:
    """First day of the month that a row belongs to: that of its window, or the one before a rollup's refresh."""
    if name == "purchases_hourly":
        return utc_month(F.col("window_start"))
    return utc_month(F.col("updated_at") - F.expr("INTERVAL 0.000001 SECOND"))


def clean_up(spark: SparkSession, store: str, as_of: dt.datetime) -> DataFrame:
    """Expire rows of all five tables; returns the rows of each table and month before and after.

    A row without a time never expires.  A table without expired rows is left as it is.
    """
    ensure_utc(spark)
    counts = []
    for name, (since, days) in LIFETIMES.items():
        before = stored_table(spark, store, name)
        expired = F.coalesce(F.col(since) + F.expr(f"INTERVAL {days} DAYS") <= F.lit(as_of), F.lit(False))
        if not before.where(expired).isEmpty():
            store_table(before.where(~expired), store, name)
        after = stored_table(spark, store, name)
        stored, kept = (rows.groupBy(_month(name).alias("month")).agg(F.count(F.lit(1)).alias(column))
                        for rows, column in ((before, "stored_rows"), (after, "kept_rows")))
        kept = kept.withColumnRenamed("month", "_month")
        counts.append(stored.join(kept, stored["month"].eqNullSafe(kept["_month"]), "left").select(
            F.lit(name).alias("table_name"), "month", "stored_rows", F.coalesce("kept_rows", F.lit(0)).alias("kept_rows")))
    return reduce(DataFrame.unionByName, counts)
