"""Batch reports over the landed tables in ``root``.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected.  Parameters that the service reads
from the clock (``as_of``) are explicit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import clean, enrich, marts, people, segments, select
from basketry.session import ensure_utc, new_run_dir
from basketry.sources.tables import Tables

RFM_AS_OF = dt.date(2027, 1, 1)


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def joined_purchases(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich.join_products(clean.clean_purchases(t.raw_purchases),
                                clean.clean_products(t.product_snapshots))


def join_products(spark: SparkSession, root: str) -> DataFrame:
    return joined_purchases(spark, root)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.category_sales(joined_purchases(spark, root))


def category_sales_weighted(spark: SparkSession, root: str) -> DataFrame:
    return marts.category_sales_weighted(joined_purchases(spark, root))


def customer_rfm(spark: SparkSession, root: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    return marts.customer_rfm(joined_purchases(spark, root), as_of)


def rfm_scores(spark: SparkSession, root: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and spend of every customer, scored from 1 to 5 against all others."""
    scratch = new_run_dir(spark, "rfm_scores")
    customer_rfm(spark, root, as_of).write.parquet(f"{scratch}/rfm")
    return segments.score_fifths(spark.read.parquet(f"{scratch}/rfm"), "customer_id", {
        "recency_score": -F.col("recency"), "frequency_score": F.col("frequency"),
        "monetary_score": F.round("monetary", 2)}, scratch)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_cohorts(clean_purchases(spark, root))


def seller_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.seller_sales(clean_purchases(spark, root), _tables(spark, root).sellers)


def paid_vs_list_price(spark: SparkSession, root: str) -> DataFrame:
    return marts.paid_vs_list_price(clean_purchases(spark, root),
                                    product_history(spark, root))


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Name, category and list price of every product over time."""
    return clean.product_history(_tables(spark, root).product_snapshots)


def net_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category and month, with and without purchases that the request log cancels."""
    cancelled = (_tables(spark, root).change_requests.where("entity = 'purchase' AND action = 'delete' AND target_id IS NOT NULL")
                 .select(F.col("target_id").alias("purchase_id")).distinct())
    return marts.net_sales(joined_purchases(spark, root), cancelled)


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every customer record, found by shared email addresses."""
    return people.merge_customers(_tables(spark, root).customer_exports, new_run_dir(spark, "merge_customers"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_products(joined_purchases(spark, root))


def daily_purchase_stats(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_purchase_stats(_tables(spark, root).raw_purchases)


def monthly_purchase_stats(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_purchase_stats(_tables(spark, root).raw_purchases)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_products(_tables(spark, root).product_snapshots)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_customers(_tables(spark, root).customer_exports)


def clean_purchases(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_purchases(_tables(spark, root).raw_purchases)


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    return clean.latest_version(_tables(spark, root).product_snapshots)


def purchase_facts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich.purchase_facts(t.raw_purchases, clean.clean_products(t.product_snapshots))


def filter_products(spark: SparkSession, root: str, category: str | None = "Audio") -> DataFrame:
    return select.filter_products(clean_products(spark, root), category)


def product_page(spark: SparkSession, root: str, category: str | None = "Audio",
                 skip: int = 0, limit: int = 100) -> DataFrame:
    return select.paginate(select.filter_products(clean_products(spark, root), category),
                           "product_id", skip, limit)


def paginate(spark: SparkSession, root: str, skip: int = 200, limit: int = 100) -> DataFrame:
    return select.paginate(clean_products(spark, root), "product_id", skip, limit)


def filter_purchases(spark: SparkSession, root: str, customer_id: int | None = 1,
                     product_id: str | None = None) -> DataFrame:
    return select.filter_purchases(clean_purchases(spark, root), customer_id, product_id)


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    keys = (t.change_requests.where((F.col("entity") == "customer") & F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("key")).distinct())
    return select.lookup_customers(keys, clean.current_customers(t.customer_exports))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return select.check_references(t.raw_purchases, t.product_snapshots, t.customer_exports,
                                   t.sellers)


def load_with_rejects(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Load landed purchases into a constrained target; returns the rejects table.

    Passing rows go to ``lake/target/purchases``, failing rows with their
    reason to ``lake/rejects/purchases``.
    """
    from basketry.operators import constraints

    lake = lake or new_run_dir(spark, "load_with_rejects")
    good, rejects = constraints.split_on_constraints(_tables(spark, root).raw_purchases)
    good.write.mode("append").parquet(f"{lake}/target/purchases")
    rejects.write.mode("append").parquet(f"{lake}/rejects/purchases")
    return spark.read.schema(rejects.schema).parquet(f"{lake}/rejects/purchases")
