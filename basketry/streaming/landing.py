"""Drain the purchase topic into the RAW layer, then stop.

A checkpoint records the offsets (or files) already read, so every run
lands only what arrived since the previous one.  Purchases go to a Parquet
file sink partitioned by purchase date; delete markers and malformed
messages go to a rejects folder.  File sinks commit each micro-batch
atomically through their metadata log, so a run that stops half-way and is
restarted lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.timeparts import utc_date
from basketry.session import ensure_utc
from basketry.sources import messages as msg

LANDED_COLUMNS = ["customer_id", "product_id", "seller_id", "quantity", "price_at_time",
                  "purchased_at"]


def landed_rows(stream: DataFrame) -> DataFrame:
    decoded = msg.only_kind(msg.decode_purchases(stream), "purchase", LANDED_COLUMNS)
    return decoded.select(*LANDED_COLUMNS,
                          utc_date(F.col("purchased_at")).alias("purchase_date"))


def drain_topic(spark: SparkSession, stream: DataFrame, raw: str, rejects: str,
                checkpoint: str) -> None:
    """Land every unread message and return when the topic is drained."""
    ensure_utc(spark)
    purchases = (landed_rows(stream).writeStream
                 .format("parquet")
                 .partitionBy("purchase_date")
                 .option("checkpointLocation", f"{checkpoint}/purchases")
                 .trigger(availableNow=True)
                 .start(raw))
    bad = (msg.rejected_messages(stream)
           .writeStream.format("parquet")
           .option("checkpointLocation", f"{checkpoint}/rejects")
           .trigger(availableNow=True)
           .start(rejects))
    purchases.awaitTermination()
    bad.awaitTermination()


def read_landed(spark: SparkSession, raw: str) -> DataFrame:
    """Committed RAW purchase rows written by ``drain_topic``."""
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
        T.StructField("price_at_time", T.DoubleType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("purchase_date", T.DateType())])
    return spark.read.schema(schema).parquet(raw)
