"""Outgoing change events, serialised as JSON for the entity topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.timeparts import iso_text

JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def to_json_with_nulls(*cols: Column) -> Column:
    """A JSON object of the columns, writing nulls instead of leaving keys out."""
    return F.to_json(F.struct(*cols), JSON_WITH_NULLS)


def _event(df: DataFrame, entity: str, action: str, key: Column, value: Column) -> DataFrame:
    return df.select("seq", F.lit(entity).alias("entity"), F.lit(action).alias("action"),
                     F.lit(f"{entity}s").alias("topic"), key.cast("string").alias("key"),
                     value.alias("value"))


def change_events(inserted: DataFrame, customer_patches: DataFrame, replacements: DataFrame,
                  deletes: DataFrame, created: DataFrame, cancels: DataFrame) -> DataFrame:
    """One event per accepted change, in the shapes the topics carry.

    Every argument holds accepted requests only.  Customer updates carry all
    current fields; they and customer deletes carry ``operation``; product
    and purchase deletes are ``{id, deleted: true}``; sellers emit only on
    creation.  Every creation event includes the new key.
    """
    cust_create = _event(
        inserted.where("entity = 'customer'"), "customer", "create", F.col("new_id"),
        to_json_with_nulls(F.col("new_id").alias("customer_id"), "first_name", "last_name",
                           "email", "phone", iso_text(F.col("created_at")).alias("created_at")))
    seller_create = _event(
        inserted.where("entity = 'seller'"), "seller", "create", F.col("new_id"),
        to_json_with_nulls(F.col("new_id").alias("id"), "name", "email", "phone", "address"))
    product_create = _event(
        inserted.where("entity = 'product'"), "product", "create", F.col("new_product_id"),
        to_json_with_nulls(F.col("new_product_id").alias("id"), "name", "description",
                           "category", "price", "stock", "image"))
    cust_update = _event(
        customer_patches, "customer", "patch", F.col("target_id"),
        to_json_with_nulls(F.col("target_id").cast("long").alias("customer_id"), "first_name",
                           "last_name", "email", "phone",
                           iso_text(F.col("created_at")).alias("created_at"),
                           F.lit("update").alias("operation")))
    product_replace = _event(
        replacements, "product", "replace", F.col("target_id"),
        to_json_with_nulls(F.col("target_id").alias("id"),
                           F.col("product_name").alias("name"), "description", "category",
                           "price", F.col("stock_quantity").alias("stock"), "image"))
    cust_delete = _event(
        deletes.where("entity = 'customer'"), "customer", "delete", F.col("target_id"),
        to_json_with_nulls(F.col("target_id").cast("long").alias("customer_id"),
                           F.lit("delete").alias("operation")))
    product_delete = _event(
        deletes.where("entity = 'product'"), "product", "delete", F.col("target_id"),
        to_json_with_nulls(F.col("target_id").alias("id"), F.lit(True).alias("deleted")))
    purchase_create = _event(
        created, "purchase", "create", F.col("purchase_id"),
        to_json_with_nulls(F.col("purchase_id").alias("id"), "customer_id", "product_id",
                           "seller_id", "quantity", "price_at_time", "total_price",
                           iso_text(F.col("purchase_ts")).alias("purchase_ts"),
                           iso_text(F.col("purchased_at")).alias("purchased_at")))
    purchase_delete = _event(
        cancels, "purchase", "delete", F.col("target_id"),
        to_json_with_nulls(F.col("target_id").alias("id"), F.lit(True).alias("deleted")))
    out = cust_create
    for df in (seller_create, product_create, cust_update, product_replace, cust_delete,
               product_delete, purchase_create, purchase_delete):
        out = out.unionByName(df)
    return out
