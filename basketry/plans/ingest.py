"""Bulk API requests and the customer dump: validation, defaults and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import ids
from basketry.operators import bulk, clean, numbering, seeding
from basketry.session import ensure_utc, new_run_dir
from basketry.sources import dump
from basketry.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    return bulk.validate_records(_tables(spark, root).bulk_requests)


def default_bulk_purchases(spark: SparkSession, root: str) -> DataFrame:
    return bulk.default_bulk_purchases(_tables(spark, root).bulk_requests)


def conform_products(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    return bulk.conform_products(_tables(spark, root).bulk_requests,
                                 run_id or ids.new_run_id()).drop("received_at")


def land_bulk_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write typed bulk purchase rows to RAW and quarantine bodies that do not parse.

    Returns the landed rows read back from ``out`` (a new run folder by default).
    """
    out = out or new_run_dir(spark, "land_bulk_records")
    rows, quarantined = bulk.land_bulk_records(_tables(spark, root).bulk_requests)
    rows.write.mode("append").parquet(f"{out}/raw/purchases")
    quarantined.write.mode("append").parquet(f"{out}/quarantine/purchases")
    return spark.read.schema(rows.schema).parquet(f"{out}/raw/purchases")


def _current_customers(spark: SparkSession, root: str) -> DataFrame:
    return clean.current_customers(_tables(spark, root).customer_exports)


def admissions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return bulk.admit_customers(bulk.customer_records(t.bulk_requests),
                                clean.current_customers(t.customer_exports))


def admit_customers(spark: SparkSession, root: str) -> DataFrame:
    return admissions(spark, root).select("request_id", "position", "email", "admitted", "error")


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    return bulk.load_summary(admissions(spark, root))


def bulk_load_customers(spark: SparkSession, root: str, scratch: str | None = None) -> DataFrame:
    """The customer table after a bulk load: current customers plus admitted records.

    New ids continue after the greatest current id in (request_id, position)
    order; numbering runs per range partition, not in one task.
    """
    scratch = scratch or new_run_dir(spark, "bulk_load_customers")
    current = _current_customers(spark, root).select(*schemas.CUSTOMER_COLUMNS)
    admitted = admissions(spark, root).where("admitted")
    numbered = numbering.with_serial(admitted, ["request_id", "position"], "_rank",
                                     f"{scratch}/numbered")
    top = current.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("_top"))
    new_rows = numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_rank")).alias("customer_id"), "first_name", "last_name",
        "email", "phone", F.col("received_at").alias("created_at"))
    bulk.load_summary(admissions(spark, root)).write.mode("overwrite").parquet(
        f"{scratch}/load_summary")
    current.unionByName(new_rows).write.mode("overwrite").parquet(f"{scratch}/customers")
    return spark.read.parquet(f"{scratch}/customers")


def parse_customer_dump(spark: SparkSession, root: str) -> DataFrame:
    return dump.parse_customer_dump(_tables(spark, root).customer_dump)


def seed_customers(spark: SparkSession, root: str, scratch: str | None = None) -> DataFrame:
    """Customers inserted from the dump; also writes the seeded table and the skipped lines.

    Skipped lines are those that do not hold the statement ('unparsed') and
    parsed records whose id or e-mail was taken ('duplicate').
    """
    scratch = scratch or new_run_dir(spark, "seed_customers")
    records = parse_customer_dump(spark, root)
    current = _current_customers(spark, root)
    inserted = seeding.seed_customers(records, current, f"{scratch}/_work")
    inserted.write.mode("overwrite").parquet(f"{scratch}/inserted")
    inserted = spark.read.parquet(f"{scratch}/inserted")
    lines = _tables(spark, root).customer_dump
    skipped = (lines.join(records.select("line_no"), "line_no", "left_anti")
                    .select("line_no", "line", F.lit("unparsed").alias("reason"))
               .unionByName(lines.join(records.join(inserted.select("line_no"), "line_no",
                                                    "left_anti").select("line_no"), "line_no")
                                 .select("line_no", "line", F.lit("duplicate").alias("reason"))))
    skipped.write.mode("overwrite").parquet(f"{scratch}/skipped")
    current.select(*schemas.CUSTOMER_COLUMNS).unionByName(inserted.drop("line_no")) \
        .write.mode("overwrite").parquet(f"{scratch}/customers")
    return inserted.drop("line_no")
