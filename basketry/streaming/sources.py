"""The purchase topic as a streaming source.

With ``kafka`` options the topic is read from the broker; otherwise from a
folder of Parquet files with the broker's columns (msg_offset,
msg_partition, msg_ts, value), each file being a slice of the topic in
offset order.  Both give the same columns, so the jobs do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schemas import PURCHASE_MESSAGES
from basketry.sources.files import is_folder

MAX_PER_TRIGGER = 10_000


def read_topic(spark: SparkSession, folder: str | None = None, *, kafka: dict | None = None,
               glob: str | None = None, files_per_trigger: int | None = None,
               max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """Streaming DataFrame of topic messages, read from the earliest offset."""
    if kafka:
        raw = (spark.readStream.format("kafka").options(**kafka)
               .option("startingOffsets", "earliest")
               .option("maxOffsetsPerTrigger", str(max_per_trigger))
               .option("failOnDataLoss", "false")
               .load())
        return raw.select(F.col("offset").alias("msg_offset"),
                          F.col("partition").alias("msg_partition"),
                          F.col("timestamp").alias("msg_ts"), "value")
    reader = spark.readStream.schema(PURCHASE_MESSAGES).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(folder)


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Streaming DataFrame of a landed topic table, which is one Parquet file or a folder that grows."""
    if is_folder(path):
        return read_topic(spark, path)
    folder, name = path.rsplit("/", 1)
    return read_topic(spark, folder, glob=name)
