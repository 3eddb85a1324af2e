"""Listing, lookup and reference checks as whole-table operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import schemas


def filter_products(products: DataFrame, category: str | None) -> DataFrame:
    """Exact category equality (case and spaces matter); no category keeps all."""
    return products if category is None else products.where(F.col("category") == F.lit(category))


def filter_purchases(purchases: DataFrame, customer_id: int | None,
                     product_id: str | None) -> DataFrame:
    """Optional filters combined with AND; 0 is a real key, not a missing one."""
    out = purchases
    if customer_id is not None:
        out = out.where(F.col("customer_id") == F.lit(customer_id))
    if product_id is not None:
        out = out.where(F.col("product_id") == F.lit(product_id))
    return out


def paginate(df: DataFrame, key: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page in primary-key order: a top-(skip+limit) sort, then the offset."""
    return df.orderBy(F.col(key).asc()).offset(skip).limit(limit)


def lookup_customers(keys: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per requested key with ``found`` and the customer's columns.

    A key matches only the id written in plain decimal digits.
    """
    dim = customers.select(F.col("customer_id").cast("string").alias("key"),
                           *schemas.CUSTOMER_COLUMNS)
    return (keys.join(dim, "key", "left")
                .select("key", F.col("customer_id").isNotNull().alias("found"),
                        *schemas.CUSTOMER_COLUMNS))


def check_references(purchases: DataFrame, snapshots: DataFrame, exports: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """Dangling references with the number of rows carrying each missing value.

    Each checked column is first reduced to its distinct values with counts
    (partial aggregation, so hot values are combined early) and only then
    anti-joined to the keys that exist.
    """
    products = snapshots.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    customers = exports.select(F.col("customer_id").alias("v")).distinct()
    seller_ids = sellers.select(F.col("seller_id").alias("v")).distinct()

    def dangling(src: DataFrame, source: str, col: str, existing: DataFrame,
                 key_col: str) -> DataFrame:
        counted = (src.where(F.col(col).isNotNull())
                      .groupBy(F.col(col).alias(key_col))
                      .agg(F.count(F.lit(1)).alias("n_rows")))
        return (counted.join(existing, key_col, "left_anti")
                       .select(F.lit(source).alias("source"), F.lit(col).alias("ref_column"),
                               F.col(key_col).cast("string").alias("ref_value"), "n_rows"))

    return (dangling(purchases, "purchase", "product_id", products, "product_id")
            .unionByName(dangling(purchases, "purchase", "customer_id", customers, "v"))
            .unionByName(dangling(purchases, "purchase", "seller_id", seller_ids, "v"))
            .unionByName(dangling(snapshots, "product", "seller_id", seller_ids, "v")))
