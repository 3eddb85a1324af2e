"""Seeding the customer table from parsed dump records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ordered import iterate_to_fixpoint


def seed_customers(records: DataFrame, current: DataFrame, scratch: str) -> DataFrame:
    """Records inserted in line order: id and e-mail must be new to the table.

    A record is skipped when its id or its e-mail (exact text) belongs to a
    current customer or to an earlier *inserted* record; a skipped record
    claims nothing, so a later record with the same e-mail may still go in.
    Returns the inserted records (phone null, created_at at midnight UTC).
    """
    ids = current.select("customer_id").distinct()
    emails = current.select("email").where(F.col("email").isNotNull()).distinct()
    candidates = (records.join(ids, "customer_id", "left_anti")
                         .join(emails, "email", "left_anti")
                         .select("line_no", "customer_id", "email"))
    candidates.write.mode("overwrite").parquet(f"{scratch}/candidates")
    candidates = candidates.sparkSession.read.parquet(f"{scratch}/candidates")

    def step(accepted: DataFrame) -> DataFrame:
        acc = candidates.join(accepted.select("line_no"), "line_no", "left_semi")
        by_id = acc.groupBy("customer_id").agg(F.min("line_no").alias("_m1"))
        by_email = acc.groupBy("email").agg(F.min("line_no").alias("_m2"))
        judged = candidates.join(by_id, "customer_id", "left").join(by_email, "email", "left")
        blocked = (F.coalesce(F.col("_m1") < F.col("line_no"), F.lit(False))
                   | F.coalesce(F.col("_m2") < F.col("line_no"), F.lit(False)))
        return judged.where(~blocked)

    inserted = iterate_to_fixpoint(candidates, "line_no", step, f"{scratch}/passes")
    return (records.join(inserted, "line_no", "left_semi")
                   .select("customer_id", "first_name", "last_name", "email",
                           F.lit(None).cast("string").alias("phone"),
                           F.to_timestamp(F.col("created_at")).alias("created_at"),
                           "line_no"))
