"""Reports over the purchase topic: decoding, enrichment, windows and rollups.

Most read the topic as a table (a batch over all messages).  The last three run
the live job as a stream and return what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import clean, enrich, windows
from basketry.session import ensure_utc, new_run_dir
from basketry.sources import messages as msg
from basketry.sources.tables import Tables, table_path
from basketry.streaming import catchup, live as job
from basketry.streaming.sources import read_topic_table

UTC = dt.timezone.utc
ACTIVITY_AS_OF = dt.datetime(2026, 12, 31, tzinfo=UTC)
RETENTION_AS_OF = dt.datetime(2027, 1, 20, tzinfo=UTC)


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def categorised_events(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events with filled time and the current product's category or 'Unknown'."""
    t = _tables(spark, root)
    events = msg.purchase_events(t.purchase_messages)
    dim = clean.clean_products(t.product_snapshots).select(
        "product_id", F.col("category").alias("_cat"))
    return (events.join(dim, "product_id", "left")
                  .withColumn("product_category", F.coalesce("_cat", F.lit("Unknown")))
                  .drop("_cat"))


def decode_purchases(spark: SparkSession, root: str) -> DataFrame:
    return msg.decode_purchases(_tables(spark, root).purchase_messages)


def fill_event_time(spark: SparkSession, root: str) -> DataFrame:
    return msg.purchase_events(_tables(spark, root).purchase_messages).select(
        "msg_offset", "purchased_at", "filled")


def enrich_purchases(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    events = msg.purchase_events(t.purchase_messages)
    return enrich.enrich_purchases(events, clean.clean_products(t.product_snapshots),
                                   clean.current_customers(t.customer_exports))


def purchases_hourly(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_windows(categorised_events(spark, root))


def hourly_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return windows.tumbling_totals(categorised_events(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return windows.top_categories(purchases_hourly(spark, root))


def hourly_sales_patterns(spark: SparkSession, root: str) -> DataFrame:
    return windows.hourly_sales_patterns(purchases_hourly(spark, root))


def weekly_sales_patterns(spark: SparkSession, root: str) -> DataFrame:
    return windows.weekly_sales_patterns(purchases_hourly(spark, root))


def monthly_sales_trends(spark: SparkSession, root: str) -> DataFrame:
    return windows.monthly_sales_trends(purchases_hourly(spark, root))


def total_records(spark: SparkSession, root: str) -> DataFrame:
    return windows.total_records(purchases_hourly(spark, root))


def category_stats(spark: SparkSession, root: str) -> DataFrame:
    return windows.category_stats(purchases_hourly(spark, root))


def top_categories_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return windows.top_categories_by_amount(category_stats(spark, root))


def hourly_activity(spark: SparkSession, root: str,
                    as_of: dt.datetime = ACTIVITY_AS_OF) -> DataFrame:
    return windows.hourly_activity(purchases_hourly(spark, root), as_of)


def latest_hours(spark: SparkSession, root: str,
                 as_of: dt.datetime = ACTIVITY_AS_OF) -> DataFrame:
    return windows.latest_hours(hourly_activity(spark, root, as_of))


def live_store(spark: SparkSession, root: str) -> str:
    """Run the live job over the whole topic; returns the folder of the tables it keeps."""
    store = new_run_dir(spark, "live")
    t = _tables(spark, root)
    topic = read_topic_table(spark, table_path(root, "purchase_messages"))
    catchup.start(topic, clean.clean_products(t.product_snapshots), store, f"{store}/_checkpoint").awaitTermination()
    return store


def run_live(spark: SparkSession, root: str) -> DataFrame:
    """The window table that the live job keeps, after it has read the whole topic."""
    return job.current_windows(spark, live_store(spark, root))


def refresh_rollups(spark: SparkSession, root: str) -> DataFrame:
    """The top-categories rollup as the live job last refreshed it."""
    return job.current_rollup(spark, live_store(spark, root), "top_categories")


def drop_late_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Events that the live job counted in some of their windows only, or in none."""
    return catchup.late_events(spark, live_store(spark, root))
