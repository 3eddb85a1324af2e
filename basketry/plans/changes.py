"""Reports and jobs that apply the service's request log to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import ids
from basketry.operators import changes, clean
from basketry.session import ensure_utc, new_run_dir
from basketry.sources.tables import Tables


class State:
    """The stored tables a request log is applied to."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        t = Tables(spark, root)
        self.spark = spark
        self.requests = t.change_requests
        self.customers = clean.current_customers(t.customer_exports)
        self.sellers = t.sellers
        self.products = clean.current_products_full(t.product_snapshots)
        self.purchases = clean.clean_purchases(t.raw_purchases)


def insert_records(spark: SparkSession, root: str, run_id: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Outcome of every create; appends accepted records to their tables under ``out``."""
    s = State(spark, root)
    out = out or new_run_dir(spark, "insert_records")
    judged = stored(spark, changes.insert_records(s.requests, s.customers, s.sellers,
                                                   run_id or ids.new_run_id(), f"{out}/_work"),
                     f"{out}/outcome")
    acc = judged.where("accepted")
    s.customers.select(*schemas.CUSTOMER_COLUMNS).unionByName(
        acc.where("entity = 'customer'").select(
            F.col("new_id").alias("customer_id"), "first_name", "last_name", "email", "phone",
            "created_at")).write.mode("overwrite").parquet(f"{out}/customers")
    s.sellers.select(*schemas.SELLER_COLUMNS).unionByName(
        acc.where("entity = 'seller'").select(
            F.col("new_id").alias("seller_id"), "name", "email", "phone", "address",
            "created_at")).write.mode("overwrite").parquet(f"{out}/sellers")
    s.products.select(*schemas.PRODUCT_FULL_COLUMNS).unionByName(
        acc.where("entity = 'product'").select(
            F.col("new_product_id").alias("product_id"), F.col("name").alias("product_name"),
            "description", "category", "price", F.col("stock").alias("stock_quantity"), "image",
            F.col("body_seller_id").alias("seller_id"))).write.mode("overwrite").parquet(
        f"{out}/products")
    judged.where("NOT accepted").write.mode("overwrite").parquet(f"{out}/rejected")
    return judged.select("seq", "entity", "accepted", "reason", "new_id", "new_product_id",
                         "created_at")


def _table_and_rejects(spark: SparkSession, table: DataFrame, outcome: DataFrame, out: str,
                       name: str) -> DataFrame:
    outcome.where("NOT accepted").write.mode("overwrite").parquet(f"{out}/rejected")
    return stored(spark, table, f"{out}/{name}")


def patch_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The customer table after all patches; refused patches kept with reasons."""
    s = State(spark, root)
    out = out or new_run_dir(spark, "patch_customers")
    table, outcome = changes.patch_customers(s.requests, s.customers, f"{out}/_work")
    return _table_and_rejects(spark, table, outcome, out, "customers")


def patch_sellers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The seller table after all patches; refused patches kept with reasons."""
    s = State(spark, root)
    out = out or new_run_dir(spark, "patch_sellers")
    table, outcome = changes.patch_sellers(s.requests, s.sellers, f"{out}/_work")
    return _table_and_rejects(spark, table, outcome, out, "sellers")


def replace_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The product table after all replacements; refused ones kept with reasons."""
    s = State(spark, root)
    out = out or new_run_dir(spark, "replace_products")
    table, outcome = changes.replace_products(s.requests, s.products)
    return _table_and_rejects(spark, table, outcome, out, "products")


def delete_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean purchases after the deletes; writes the reduced tables and refused deletes."""
    s = State(spark, root)
    out = out or new_run_dir(spark, "delete_records")
    done = changes.delete_records(s.requests, s.customers, s.sellers, s.products, s.purchases)
    for name in ("customers", "sellers", "products"):
        done[name].write.mode("overwrite").parquet(f"{out}/{name}")
    return _table_and_rejects(spark, done["purchases"], done["outcome"], out, "purchases")


def _creates(s: State) -> DataFrame:
    return changes.purchase_creates(s.requests, s.products)


def price_purchases(spark: SparkSession, root: str) -> DataFrame:
    s = State(spark, root)
    return _creates(s).select("seq", "status", "product_id", "customer_id", "seller_id",
                              "quantity", "price_at_time", "total_price", "purchased_at")


def reserve_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reserve stock for valid purchase creates; writes the product table with the new stock."""
    s = State(spark, root)
    out = out or new_run_dir(spark, "reserve_stock")
    reserved = stored(spark, changes.reserve_stock(_creates(s), s.products, f"{out}/_work"),
                       f"{out}/reservations")
    changes.apply_stock(s.products, reserved).write.mode("overwrite").parquet(f"{out}/products")
    return reserved


def create_purchases(spark: SparkSession, root: str, run_id: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Purchase creation over the log's creates.

    Appends accepted purchases to the purchase table and writes the product
    table with the new stock, both under ``out``.
    """
    s = State(spark, root)
    out = out or new_run_dir(spark, "create_purchases")
    created = stored(spark, changes.create_purchases(_creates(s), s.products,
                                                      run_id or ids.new_run_id(),
                                                      f"{out}/_work"), f"{out}/outcome")
    accepted = created.where(F.col("status") == "accepted").select(
        "purchase_id", "customer_id", "product_id", "seller_id", "quantity", "price_at_time",
        "purchased_at", F.to_date("purchased_at").alias("purchase_date"))
    s.purchases.select(*schemas.PURCHASE_COLUMNS).unionByName(accepted) \
        .write.mode("overwrite").parquet(f"{out}/purchases")
    changes.apply_stock(s.products, created.select("seq", "product_id", "stock_after")) \
        .write.mode("overwrite").parquet(f"{out}/products")
    return created.select("seq", "status", "product_id", "quantity", "price_at_time",
                          "total_price", "purchased_at", "stock_after", "purchase_id")


def cancel_purchases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cancel purchases; writes the purchase table without them and the refused cancels."""
    s = State(spark, root)
    out = out or new_run_dir(spark, "cancel_purchases")
    done = changes.cancel_purchases(s.requests, s.purchases, s.products)
    done["purchases"].write.mode("overwrite").parquet(f"{out}/purchases")
    done["outcome"].where("NOT accepted").write.mode("overwrite").parquet(f"{out}/rejected")
    return stored(spark, done["stock"], f"{out}/returned_stock")


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    s = State(spark, root)
    return changes.stock_ledger(_creates(s), s.requests, s.purchases, s.products,
                                new_run_dir(spark, "stock_ledger"))


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a stage once and read it back, so later stages reuse it instead of its plan."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
