"""Land the files of a growing table once each.

Before files are landed, a plan that names them is written to a ledger beside
the target, one numbered folder a load.  A run that stops half-way therefore
leaves a plan without a finished load, which the next run completes with the
same files before it plans the ones that have come since.  Nothing lands twice
and nothing is left out, however many files join the table in between.

A file is known by its path, size and time of change; tables are expected to
grow by new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.files import exists

_KEY = ["_file", "_size", "_changed"]


def _with_file(source: DataFrame) -> DataFrame:
    return source.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
                         F.col("_metadata.file_modification_time").alias("_changed"))


def land_new_files(source: DataFrame, target: str) -> int:
    """Write the rows of files not landed before to a new load under ``target``; returns the number of loads so far."""
    spark, ledger = source.sparkSession, f"{target}_ledger"
    loads = 0
    while exists(f"{ledger}/load={loads + 1}/_SUCCESS"):
        loads += 1

    def land(load: int) -> None:
        planned = spark.read.parquet(f"{ledger}/load={load}")
        (_with_file(source).join(planned, _KEY, "left_semi").select(source.columns)
         .write.mode("overwrite").parquet(f"{target}/load={load}"))

    new = _with_file(source).select(_KEY).distinct()
    if loads:
        if not exists(f"{target}/load={loads}/_SUCCESS"):
            land(loads)
        new = new.join(spark.read.parquet(*[f"{ledger}/load={n}" for n in range(1, loads + 1)]), _KEY, "left_anti")
    if new.isEmpty():
        return loads
    new.write.mode("overwrite").parquet(f"{ledger}/load={loads + 1}")
    land(loads + 1)
    return loads + 1
