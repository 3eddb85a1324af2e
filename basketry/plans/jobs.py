"""End-to-end jobs: nightly marts, the daily landing job, ingest, stage load and monitoring.

Scheduling is left to the caller (cron, a workflow tool, spark-submit).
Every job writes under ``lake`` (a fresh run folder under the session's work
root when omitted) and returns its headline table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas
from basketry.functions.timeparts import iso_text, utc_date
from basketry.operators import bulk, clean, enrich, events, marts, windows
from basketry.plans import live, stores
from basketry.plans.facts import bring_facts_up_to_date
from basketry.session import ensure_utc, new_run_dir
from basketry.sources import files, sinks
from basketry.sources.ledger import land_new_files
from basketry.sources.tables import Tables, table_path
from basketry.streaming import landing
from basketry.streaming.sources import read_topic, read_topic_table

RFM_AS_OF = dt.date(2027, 1, 1)

# Columns a file needs to reach STAGE.
CUSTOMER_REQUIRED = ["customer_id", "first_name", "last_name", "email"]
PURCHASE_REQUIRED = ["customer_id", "product_id", "seller_id", "quantity", "price_at_time", "purchased_at"]

# A file-based purchase topic written by the ingest job: the broker's columns
# plus the bulk request each message came from.
TOPIC_SCHEMA = T.StructType(schemas.PURCHASE_MESSAGES.fields
                            + [T.StructField("request_id", T.LongType())])


def _lake(spark: SparkSession, lake: str | None, name: str) -> str:
    ensure_utc(spark)
    return lake or new_run_dir(spark, name)


# ------------------------------------------------------------------ nightly

def build_marts(spark: SparkSession, purchases: DataFrame, snapshots: DataFrame,
                exports: DataFrame, lake: str, as_of: dt.date = RFM_AS_OF) -> None:
    """Curated tables, then the category, customer and product marts.

    Dimensions are replaced whole; purchases replace only the dates present.
    The marts read the curated tables back, and the shared join is persisted
    once for the three of them.
    """
    cur = f"{lake}/curated"
    stores.store_purchases(clean.clean_purchases(purchases), f"{cur}/purchases")
    stores.store_products(clean.clean_products(snapshots), f"{cur}/products")
    stores.store_customers(clean.clean_customers(exports), f"{cur}/customers")
    curated_purchases = spark.read.parquet(f"{cur}/purchases").select(*schemas.PURCHASE_COLUMNS)
    curated_products = spark.read.parquet(f"{cur}/products").select(*schemas.PRODUCT_COLUMNS)
    joined = enrich.join_products(curated_purchases, curated_products).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.overwrite_mart(marts.category_sales(joined), f"{lake}/marts/category_sales")
        sinks.overwrite_mart(marts.customer_rfm(joined, as_of), f"{lake}/marts/customer_rfm")
        sinks.overwrite_mart(marts.top_products(joined), f"{lake}/marts/top_products")
    finally:
        joined.unpersist()


def run_marts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Nightly job: staged tables -> curated tables -> marts; returns the category mart."""
    lake = _lake(spark, lake, "run_marts")
    t = Tables(spark, root)
    build_marts(spark, t.raw_purchases, t.product_snapshots, t.customer_exports, lake)
    return spark.read.parquet(f"{lake}/marts/category_sales")


# -------------------------------------------------------------------- daily

def _read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path`` without folder keys that its schema does not name."""
    if not files.exists(path):
        return None
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stage_customers(spark: SparkSession, lake: str, as_of: dt.datetime) -> None:
    """Replace the month's customers in STAGE by its export, if every file of that is valid."""
    raw = f"{lake}/raw/customers"
    month = f"export_year={as_of.year}/export_month={as_of.month}/"
    files.validate_files(spark, raw, CUSTOMER_REQUIRED).write.mode("overwrite").parquet(f"{lake}/verdicts/customers")
    judged = spark.read.parquet(f"{lake}/verdicts/customers").where(F.col("path").startswith(month))
    if judged.where("verdict != 'valid'").isEmpty():
        exported = stores.read_exports(spark, raw).where(
            (F.col("export_year") == as_of.year) & (F.col("export_month") == as_of.month))
        stores.export_snapshot(exported, f"{lake}/stage/customers", as_of)


def run_daily(spark: SparkSession, root: str, lake: str | None = None,
              as_of: dt.datetime | None = None) -> DataFrame:
    """Daily job: land the three sources, promote valid files, write statistics and facts.

    1. Export the customer table under the current year and month.
    2. Land the product load as a new RAW file.
    3. Drain unread purchase messages into RAW (checkpointed).
    4. Give each landed file a verdict, kept under ``verdicts``; valid ones go to STAGE.
    5. Reload the daily and monthly statistics marts from STAGE purchases
       (uncleaned) and bring the fact table, partitioned by year, month and day,
       up to date: only dates with new purchases or changed products are replaced.
    Every source file lands once, however many others join it later, so a
    rerun adds nothing and a grown source adds only what is new.
    A missing entity is skipped; the job stops only when all three are missing.
    Returns the daily statistics mart.
    """
    lake = _lake(spark, lake, "run_daily")
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    raw, stage = f"{lake}/raw", f"{lake}/stage"

    def landed(name: str) -> DataFrame | None:
        return _read_if_present(spark, table_path(root, name), schemas.TABLES[name])

    exports, snapshots = landed("customer_exports"), landed("product_snapshots")
    purchases, messages = landed("raw_purchases"), landed("purchase_messages")
    if exports is None and snapshots is None and purchases is None and messages is None:
        raise RuntimeError(f"no customers, products or purchases to land under {root}")

    if exports is not None:
        if stores.export_snapshot(clean.current_customers(exports), f"{raw}/customers", as_of):
            stage_customers(spark, lake, as_of)
    entities = []
    if snapshots is not None:
        land_new_files(snapshots, f"{raw}/products")
        entities.append(("products", files.PRODUCT_REQUIRED))
    if purchases is not None:
        land_new_files(purchases, f"{raw}/purchases")
        entities.append(("purchases", PURCHASE_REQUIRED))
    if messages is not None:
        stream = read_topic_table(spark, table_path(root, "purchase_messages"))
        landing.drain_topic(spark, stream, f"{raw}/purchases_stream", f"{raw}/rejects",
                            f"{lake}/_checkpoints/landing")
        entities.append(("purchases_stream", PURCHASE_REQUIRED))

    for entity, required in entities:
        verdicts = files.validate_files(spark, f"{raw}/{entity}", required)
        verdicts.write.mode("overwrite").parquet(f"{lake}/verdicts/{entity}")
        files.promote_to_stage(spark.read.parquet(f"{lake}/verdicts/{entity}"),
                               f"{stage}/{entity}").collect()

    parts = [df for df in (
        _read_if_present(spark, f"{stage}/purchases", schemas.RAW_PURCHASES),
        _read_if_present(spark, f"{stage}/purchases_stream", schemas.RAW_PURCHASES))
        if df is not None]
    products = _read_if_present(spark, f"{stage}/products", schemas.PRODUCT_SNAPSHOTS)
    if parts:
        staged = parts[0]
        for p in parts[1:]:
            staged = staged.unionByName(p)
        staged = staged.withColumn("purchase_date", utc_date(F.col("purchased_at")))
        sinks.overwrite_mart(marts.daily_purchase_stats(staged), f"{lake}/marts/daily")
        sinks.overwrite_mart(marts.monthly_purchase_stats(staged), f"{lake}/marts/monthly")
        if products is not None:
            bring_facts_up_to_date(staged, clean.clean_products(products), spark.read.parquet(f"{lake}/marts/daily"), f"{lake}/facts")
        return spark.read.parquet(f"{lake}/marts/daily")
    empty = marts.daily_purchase_stats(spark.createDataFrame([], schemas.RAW_PURCHASES))
    return empty


def run_daily_changes(spark: SparkSession, root: str, lake: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Run the daily job and return the statistics of the dates that it added purchases to."""
    before, kept = f"{lake}/marts/daily", new_run_dir(spark, "daily_before")
    if files.exists(before):
        spark.read.parquet(before).write.parquet(kept)
    else:
        marts.daily_purchase_stats(spark.createDataFrame([], schemas.RAW_PURCHASES)).write.parquet(kept)
    now = run_daily(spark, root, lake, as_of)
    old = spark.read.schema(now.schema).parquet(kept).select(F.col("purchase_date").alias("_date"), F.col("total_purchases").alias("_before"))
    # Staged purchases are only ever added, so a date has changed exactly when its count has grown.
    return (now.join(old, now["purchase_date"].eqNullSafe(old["_date"]), "left")
            .where(F.col("total_purchases") > F.coalesce("_before", F.lit(0))).select(now.columns))


# ------------------------------------------------------------------- ingest

def run_ingest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Bulk purchases -> defaults -> events on the topic -> RAW -> STAGE.

    Refused requests are reported under ``refused``.  Publishing skips
    requests already on the topic and landing is checkpointed, so rerunning
    after a stop lands no record twice.  Returns the landed RAW rows.
    """
    lake = _lake(spark, lake, "run_ingest")
    requests = Tables(spark, root).bulk_requests
    bulk.refused_requests(requests, "purchases").write.mode("overwrite").parquet(
        f"{lake}/refused")
    defaulted = bulk.default_bulk_purchases(requests)
    topic = f"{lake}/topic"
    published = _read_if_present(spark, topic, TOPIC_SCHEMA)
    if published is not None:
        defaulted = defaulted.join(published.select("request_id").distinct(), "request_id",
                                   "left_anti")
    payload = events.to_json_with_nulls(
        "customer_id", "product_id", "seller_id", "quantity", "price_at_time",
        iso_text(F.col("purchased_at")).alias("purchased_at"))
    messages = defaulted.select(
        "request_id",
        (F.col("request_id") * F.lit(1_000_000) + F.col("position")).alias("msg_offset"),
        F.lit(0).alias("msg_partition"), F.current_timestamp().alias("msg_ts"),
        F.encode(payload, "UTF-8").alias("value"))
    messages.write.mode("append").parquet(topic)
    stream = read_topic(spark, topic)
    landing.drain_topic(spark, stream, f"{lake}/raw/purchases", f"{lake}/raw/rejects",
                        f"{lake}/_checkpoints/landing")
    verdicts = files.validate_files(spark, f"{lake}/raw/purchases",
                                    ["customer_id", "product_id", "quantity"])
    files.promote_to_stage(verdicts, f"{lake}/stage/purchases").collect()
    return landing.read_landed(spark, f"{lake}/raw/purchases")


# --------------------------------------------------------------- monitoring

def stream_monitor_report(spark: SparkSession, root: str,
                          as_of: dt.datetime = live.ACTIVITY_AS_OF) -> DataFrame:
    """One monitoring report over the window table, in long form.

    Sections: total records, per-category statistics, recent hourly
    activity, the top five categories by amount and by count, the five
    latest hours and the sizes of the landed tables.
    """
    win = live.purchases_hourly(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    stats = windows.category_stats(win)
    activity = windows.hourly_activity(win, as_of)

    def section(name: str, df: DataFrame, label, position, records, purchases, amount):
        return df.select(F.lit(name).alias("section"), position.cast("int").alias("position"),
                         label.cast("string").alias("label"), records.cast("long").alias("records"),
                         purchases.cast("long").alias("purchases"),
                         amount.cast("double").alias("amount"))

    none = F.lit(None)
    parts = [
        section("total_records", windows.total_records(win), F.lit("windows"), F.lit(1),
                F.col("total_records"), none, none),
        section("category_stats", stats, F.col("product_category"), none, F.col("records"),
                F.col("total_purchases"), F.col("total_amount")),
        section("hourly_activity", activity, F.col("hour"), none, none, F.col("purchases"),
                F.col("amount")),
        section("top_categories_by_amount", windows.top_categories_by_amount(stats),
                F.col("product_category"), F.col("rank"), F.col("records"),
                F.col("total_purchases"), F.col("total_amount")),
        section("top_categories", windows.top_categories(win), F.col("product_category"), none,
                none, F.col("total_cnt"), none),
        section("latest_hours", windows.latest_hours(activity), F.col("hour"), none, none,
                F.col("purchases"), F.col("amount")),
        section("table_stats", stores.table_stats(spark, root), F.col("table"), none,
                F.col("rows"), none, F.col("bytes")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
