"""Load STAGE from everything that has landed in RAW, and report what stayed behind.

Every entity has its own folder in RAW, split by whatever its landing job
splits it by.  All files are checked; the verdicts are kept as a table, valid
files are copied to STAGE under the same path, and the others stay where they
are.  A copy replaces the file of its name, so a second run changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.jobs import PURCHASE_REQUIRED
from basketry.sources import files

#: Columns that a landed file needs, per entity.
REQUIRED = {
    "customers": ["customer_id", "first_name", "last_name", "email", "created_at"],
    "purchases": PURCHASE_REQUIRED,
    "products": files.PRODUCT_REQUIRED,
}


def partition_label(path: Column) -> Column:
    """The folders of a file as one label: values only for ``key=value``, null for the folder of null keys."""
    folders = F.slice(F.split(path, "/"), 1, F.size(F.split(path, "/")) - 1)
    label = F.array_join(F.transform(folders, lambda f: F.regexp_replace(f, "^[^=]*=", "")), "/")
    return F.when(label != "__HIVE_DEFAULT_PARTITION__", label)


def load_stage(spark: SparkSession, lake: str) -> DataFrame:
    """Promote the valid files of ``lake``/raw; one row per entity, partition and verdict.

    ``missing`` names the required columns that files of the partition lack, and
    ``staged_rows`` counts the rows that STAGE holds for it, 0 for files left in RAW.
    Entities that have not landed yet are skipped.
    """
    reports = []
    for entity, required in REQUIRED.items():
        raw, stage, kept = (f"{lake}/{layer}/{entity}" for layer in ("raw", "stage", "verdicts"))
        if not files.exists(raw):
            continue
        files.validate_files(spark, raw, required).write.mode("overwrite").parquet(kept)
        verdicts = spark.read.schema(files.VERDICT_SCHEMA).parquet(kept)
        files.promote_to_stage(verdicts, stage).write.mode("overwrite").parquet(f"{lake}/promoted/{entity}")
        judged = verdicts.select("path", "verdict", "missing")
        if files.exists(stage):
            staged = files.rows_per_file(spark, stage).withColumn("verdict", F.lit("valid"))
            judged = judged.join(staged, ["path", "verdict"], "left")
        else:
            judged = judged.withColumn("rows", F.lit(None).cast("long"))
        reports.append(judged.groupBy(F.lit(entity).alias("entity"), partition_label(F.col("path")).alias("partition"), "verdict")
                       .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("missing")))).alias("missing"),
                            F.coalesce(F.sum("rows"), F.lit(0)).alias("staged_rows")))
    if not reports:
        raise RuntimeError(f"nothing has landed under {lake}/raw")
    return reduce(DataFrame.unionByName, reports)
