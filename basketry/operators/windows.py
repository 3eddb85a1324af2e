"""Sliding purchase windows per category and the rollups read from them.

Windows last one hour and start every ten minutes (aligned to the epoch), so
each event lands in six windows and any sum over windows is six times the
event total.  ``tumbling_totals`` gives the true totals.  The rollups are
recomputed from whatever window rows are current; they never add up emitted
totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.money import money_avg, money_sum
from basketry.functions.timeparts import iso_weekday, utc_hour_of_day, utc_hour_start, utc_month_text

WINDOW = "1 hour"
SLIDE = "10 minutes"


def _window_measures():
    return [F.count(F.lit(1)).alias("cnt"),
            money_sum(F.col("price_at_time")).alias("total_amount"),
            F.sum(F.col("quantity").cast("long")).alias("total_quantity")]


def sliding_windows(events: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """One row per category and window holding at least one event.

    ``events`` needs product_category, purchased_at, price_at_time, quantity.
    """
    return (events.groupBy(F.window("purchased_at", window, slide).alias("w"), "product_category")
                  .agg(*_window_measures())
                  .select("product_category", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "cnt", "total_amount",
                          "total_quantity", F.current_timestamp().alias("processed_at")))


def tumbling_totals(events: DataFrame, window: str = WINDOW) -> DataFrame:
    """Non-overlapping windows: each event counts exactly once."""
    return (events.groupBy(F.window("purchased_at", window).alias("w"), "product_category")
                  .agg(*_window_measures())
                  .select("product_category", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "cnt", "total_amount",
                          "total_quantity"))


def top_categories(windows: DataFrame, n: int = 5) -> DataFrame:
    """The n categories with the greatest summed window count."""
    return (windows.groupBy("product_category").agg(F.sum("cnt").alias("total_cnt"))
                   .orderBy(F.col("total_cnt").desc(), F.col("product_category").asc())
                   .limit(n)
                   .withColumn("updated_at", F.current_timestamp()))


def _patterns(windows: DataFrame, key) -> DataFrame:
    return (windows.groupBy(key, "product_category")
                   .agg(money_avg(F.col("total_amount")).alias("avg_sales"),
                        F.sum("cnt").alias("total_cnt"))
                   .withColumn("updated_at", F.current_timestamp()))


def hourly_sales_patterns(windows: DataFrame) -> DataFrame:
    return _patterns(windows, utc_hour_of_day(F.col("window_start")).alias("hour_of_day"))


def weekly_sales_patterns(windows: DataFrame) -> DataFrame:
    """Weekday of window_start numbered Monday = 1 ... Sunday = 7."""
    return _patterns(windows, iso_weekday(F.col("window_start")).alias("day_of_week"))


def monthly_sales_trends(windows: DataFrame) -> DataFrame:
    """Per 'yyyy-MM' of window_start (a window belongs to the month it starts in)."""
    return (windows.groupBy(utc_month_text(F.col("window_start")).alias("year_month"),
                            "product_category")
                   .agg(money_sum(F.col("total_amount")).alias("total_amount"),
                        F.sum("cnt").alias("total_cnt"))
                   .withColumn("updated_at", F.current_timestamp()))


def total_records(windows: DataFrame) -> DataFrame:
    return windows.agg(F.count(F.lit(1)).alias("total_records"))


def category_stats(windows: DataFrame) -> DataFrame:
    return (windows.groupBy("product_category")
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.sum("cnt").alias("total_purchases"),
                        money_sum(F.col("total_amount")).alias("total_amount"))
                   .orderBy(F.col("total_amount").desc_nulls_last(),
                            F.col("product_category").asc()))


def top_categories_by_amount(stats: DataFrame, n: int = 5) -> DataFrame:
    """First n rows of ``category_stats`` numbered from one (a top-n sort)."""
    order = [F.col("total_amount").desc_nulls_last(), F.col("product_category").asc()]
    top = stats.orderBy(*order).limit(n)
    # At most n rows remain, so the unpartitioned window below is tiny.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_category", "records", "total_purchases", "total_amount")


def hourly_activity(windows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Window counts and amounts per clock hour for windows starting in the last 24 hours."""
    since = as_of - dt.timedelta(hours=24)
    return (windows.where(F.col("window_start") >= F.lit(since))
                   .groupBy(utc_hour_start(F.col("window_start")).alias("hour"))
                   .agg(F.sum("cnt").alias("purchases"),
                        money_sum(F.col("total_amount")).alias("amount"))
                   .orderBy("hour"))


def latest_hours(activity: DataFrame, n: int = 5) -> DataFrame:
    """The n most recent hours, oldest first."""
    return activity.orderBy(F.col("hour").desc()).limit(n).orderBy("hour")


def apply_retention(windows: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Window rows that have not expired: window_end + days later than as_of."""
    return windows.where(F.col("window_end") + F.expr(f"INTERVAL {days} DAYS") > F.lit(as_of))
