"""Jobs that write to the lake and return what they wrote, read back.

Each takes the folder of landed tables and, optionally, ``lake``: the folder
to write under (a fresh run folder under the session's work root when
omitted).  What is returned is always read back from storage, so it shows
exactly what a later reader sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas
from basketry.functions.timeparts import iso_text
from basketry.operators import bulk, clean, events, windows
from basketry.plans import batch, live
from basketry.session import ensure_utc, new_run_dir
from basketry.sources import sinks
from basketry.sources.messages import rejected_messages
from basketry.sources.tables import Tables, table_path
from basketry.streaming import landing
from basketry.streaming.sources import read_topic

UTC = dt.timezone.utc
EXPORT_AS_OF = dt.datetime(2027, 1, 5, tzinfo=UTC)
RETENTION_AS_OF = dt.datetime(2027, 1, 20, tzinfo=UTC)


def _lake(spark: SparkSession, lake: str | None, name: str) -> str:
    ensure_utc(spark)
    return lake or new_run_dir(spark, name)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The stored table at ``path`` with the columns of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store_purchases(purchases: DataFrame, path: str) -> None:
    """Replace the dates present in ``purchases``; other dates stay."""
    sinks.overwrite_partitions(purchases, path, F.col("purchase_date"), "date_key")


def store_products(products: DataFrame, path: str) -> None:
    sinks.replace_table(products.withColumn("category_key", sinks.text_key(F.col("category"))),
                        path, ["category_key"])


def store_customers(customers: DataFrame, path: str) -> None:
    sinks.replace_table(customers.withColumn("created_month", F.date_format("created_at", "yyyy-MM")),
                        path, ["created_month"])


def clean_purchases(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Write the curated purchases by date."""
    path = f"{_lake(spark, lake, 'clean_purchases')}/curated/purchases"
    purchases = batch.clean_purchases(spark, root)
    store_purchases(purchases, path)
    return read_back(purchases, path)


def clean_products(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Write the curated products by category."""
    path = f"{_lake(spark, lake, 'clean_products')}/curated/products"
    products = batch.clean_products(spark, root)
    store_products(products, path)
    return read_back(products, path)


def clean_customers(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Write the curated customers by the month they were created."""
    path = f"{_lake(spark, lake, 'clean_customers')}/curated/customers"
    customers = batch.clean_customers(spark, root)
    store_customers(customers, path)
    return read_back(customers, path)


def purchase_facts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Replace the fact table, partitioned by year, month and day."""
    path = f"{_lake(spark, lake, 'purchase_facts')}/facts/purchases"
    facts = batch.purchase_facts(spark, root)
    sinks.replace_table(facts, path, ["year", "month", "day"])
    return read_back(facts, path)


def decode_purchases(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Every topic message decoded; delete markers and malformed ones also go to ``rejects``."""
    lake = _lake(spark, lake, "decode_purchases")
    rejected_messages(Tables(spark, root).purchase_messages).write.mode("overwrite").parquet(
        f"{lake}/rejects/purchase_messages")
    return live.decode_purchases(spark, root)


def land_purchase_stream(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Drain the topic into RAW purchases; a second run adds nothing."""
    lake = _lake(spark, lake, "land_purchase_stream")
    stream = read_topic(spark, root, glob="purchase_messages.parquet")
    landing.drain_topic(spark, stream, f"{lake}/raw/purchases_stream",
                        f"{lake}/raw/rejects", f"{lake}/_checkpoints/landing")
    return landing.read_landed(spark, f"{lake}/raw/purchases_stream")


def export_snapshot(customers: DataFrame, raw: str, as_of: dt.datetime) -> bool:
    """Write the customer table under its export year and month; False when empty."""
    if customers.isEmpty():
        return False
    (customers.select(*schemas.CUSTOMER_COLUMNS,
                      F.lit(as_of.year).alias("export_year"),
                      F.lit(as_of.month).alias("export_month"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("export_year", "export_month").parquet(raw))
    return True


def read_exports(spark: SparkSession, raw: str) -> DataFrame:
    return spark.read.schema(schemas.CUSTOMER_EXPORTS).parquet(raw)


def export_customers(spark: SparkSession, root: str, lake: str | None = None,
                     as_of: dt.datetime = EXPORT_AS_OF) -> DataFrame:
    """Snapshot the customer table twice in the same month; one copy remains."""
    lake = _lake(spark, lake, "export_customers")
    current = clean.current_customers(Tables(spark, root).customer_exports)
    raw = f"{lake}/raw/customers"
    for _ in range(2):
        export_snapshot(current, raw, as_of)
    return read_exports(spark, raw).where(
        (F.col("export_year") == as_of.year) & (F.col("export_month") == as_of.month))


PRODUCT_LAND_COLUMNS = ["product_id", "product_name", "description", "category", "price",
                        "stock_quantity", "loaded_at"]


def land_product_rows(rows: DataFrame, raw: str) -> None:
    """Append product rows as one new file per load (``load`` = minute stamp and request)."""
    load = F.concat_ws("-", F.date_format("loaded_at", "yyyyMMddHHmm"),
                       F.col("request_id").cast("string"))
    (rows.withColumn("load", load).repartition("load")
         .write.mode("append").partitionBy("load").parquet(raw))


def land_products(spark: SparkSession, root: str, lake: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Land accepted bulk product requests in RAW, one new file per request."""
    from basketry.functions import ids

    lake = _lake(spark, lake, "land_products")
    conformed = bulk.conform_products(Tables(spark, root).bulk_requests,
                                      run_id or ids.new_run_id())
    rows = conformed.select("request_id", *PRODUCT_LAND_COLUMNS[:-1],
                            F.date_trunc("minute", "received_at").alias("loaded_at"))
    land_product_rows(rows, f"{lake}/raw/products")
    landed = T.StructType([f for f in schemas.PRODUCT_SNAPSHOTS.fields
                           if f.name in PRODUCT_LAND_COLUMNS])
    return spark.read.schema(landed).parquet(f"{lake}/raw/products").select(
        *PRODUCT_LAND_COLUMNS)


def overwrite_mart(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Reload the category mart twice; the mart holds one copy of the result."""
    lake = _lake(spark, lake, "overwrite_mart")
    target = f"{lake}/marts/category_sales"
    for _ in range(2):
        sinks.overwrite_mart(batch.category_sales(spark, root), target)
    return spark.read.parquet(target)


def seller_sales(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Reload the seller mart."""
    target = f"{_lake(spark, lake, 'seller_sales')}/marts/seller_sales"
    sales = batch.seller_sales(spark, root)
    sinks.overwrite_mart(sales, target)
    return read_back(sales, target)


def net_sales(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Reload the mart of sales net of cancellations."""
    target = f"{_lake(spark, lake, 'net_sales')}/marts/net_sales"
    sales = batch.net_sales(spark, root)
    sinks.overwrite_mart(sales, target)
    return read_back(sales, target)


def append_mart(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Append the daily statistics twice, as two daily runs do."""
    lake = _lake(spark, lake, "append_mart")
    target = f"{lake}/marts/daily_purchase_stats"
    for _ in range(2):
        sinks.append_mart(batch.daily_purchase_stats(spark, root), target)
    return spark.read.parquet(target)


def purchase_messages_out(purchases: DataFrame, topic: str = "purchases") -> DataFrame:
    """Clean purchases as topic messages: JSON with every key, nulls written."""
    value = events.to_json_with_nulls(
        F.col("purchase_id").alias("id"), "customer_id", "product_id", "seller_id", "quantity",
        "price_at_time", iso_text(F.col("purchased_at")).alias("purchased_at"))
    return purchases.select(F.lit(topic).alias("topic"), value.alias("value"))


def publish(messages: DataFrame, *, kafka: dict | None = None, folder: str | None = None
            ) -> None:
    """Send (topic, value) rows to Kafka, or append them to a folder as a file topic."""
    if kafka:
        messages.selectExpr("topic", "CAST(value AS BINARY) AS value") \
                .write.format("kafka").options(**kafka).save()
    else:
        messages.write.mode("append").parquet(folder)


def publish_events(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Send the clean purchases to a file topic; returns the messages on it."""
    topic = f"{_lake(spark, lake, 'publish_events')}/topics/purchases"
    messages = purchase_messages_out(batch.clean_purchases(spark, root))
    publish(messages, folder=topic)
    return read_back(messages, topic)


def readable_size(bytes_col) -> F.Column:
    """Bytes as text in powers of 1024: '512.00 B', '1.50 KiB', '2.00 MiB'..."""
    b = bytes_col.cast("double")
    units = ["B", "KiB", "MiB", "GiB", "TiB", "PiB"]
    out = None
    for i, unit in reversed(list(enumerate(units))):
        text = F.format_string(f"%.2f {unit}", b / F.lit(1024.0 ** i))
        out = text if out is None else F.when(b >= F.lit(1024.0 ** i), text).otherwise(out)
    return out


def file_stats(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Size, rows and last change of one stored table, from file metadata."""
    files = (spark.read.parquet(path)
             .select(F.col("_metadata.file_path").alias("f"),
                     F.col("_metadata.file_size").alias("s"),
                     F.col("_metadata.file_modification_time").alias("m"))
             .groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.first("s").alias("s"),
                               F.max("m").alias("m")))
    return files.agg(F.sum("s").alias("bytes"), F.sum("rows").alias("rows"),
                     F.max("m").alias("last_modified"),
                     F.count(F.lit(1)).alias("files")).select(
        F.lit(name).alias("table"), readable_size(F.col("bytes")).alias("size"), "bytes",
        "rows", "files", "last_modified")


def table_stats(spark: SparkSession, root: str,
                names: tuple[str, ...] = ("raw_purchases", "purchase_messages")) -> DataFrame:
    out = None
    for name in names:
        df = file_stats(spark, name, table_path(root, name))
        out = df if out is None else out.unionByName(df)
    return out


def apply_retention(spark: SparkSession, root: str, lake: str | None = None,
                    as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Store the window table, then rewrite it without rows expired at ``as_of``.

    Each rewrite goes to a new version folder, so the plan never overwrites
    the path it reads.
    """
    lake = _lake(spark, lake, "apply_retention")
    live.purchases_hourly(spark, root).write.mode("overwrite").parquet(f"{lake}/windows/v0")
    stored = spark.read.parquet(f"{lake}/windows/v0")
    windows.apply_retention(stored, as_of).write.mode("overwrite").parquet(f"{lake}/windows/v1")
    return spark.read.parquet(f"{lake}/windows/v1").select(*schemas.WINDOW_COLUMNS)
