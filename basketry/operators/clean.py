"""Curated dimensions and the curated purchase table.

All choices among versions use a total order, so a rerun over the same files
always picks the same rows.  ``row_number() == 1`` over a partitioned window
is planned by Spark as a group limit that runs before the shuffle as well as
after it, so only one candidate per key and map task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry import schemas
from basketry.functions.timeparts import utc_date


def _first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Drop exact repeats and rows missing customer, product or time; set the UTC date.

    Null prices, quantities, sellers and purchase ids stay, as do zero or
    negative quantities.  Rows that differ only in ``purchase_id`` are kept.
    """
    cols = schemas.PURCHASE_COLUMNS
    return (raw.select(*cols)
               .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                      & F.col("purchased_at").isNotNull())
               .dropDuplicates(cols)
               .withColumn("purchase_date", utc_date(F.col("purchased_at"))))


# Tie-break among product loads with the same loaded_at.
_PRODUCT_TIE = ["product_name", "category", "price", "stock_quantity", "seller_id",
                "description", "image"]


def current_products_full(snapshots: DataFrame) -> DataFrame:
    """Newest complete load of every product, all columns.

    Rows without id, name or category are dropped first, so an incomplete
    newer load never displaces a complete older one.
    """
    complete = snapshots.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()
                               & F.col("category").isNotNull())
    order = [F.col("loaded_at").desc()] + [F.col(c).asc_nulls_first() for c in _PRODUCT_TIE]
    return _first_per_key(complete, ["product_id"], order)


def product_loads(snapshots: DataFrame) -> DataFrame:
    """Complete loads of every product, one for each time it was loaded.

    Of several loads of a product at the same time, the one counts that the
    curated dimension would take.
    """
    complete = snapshots.dropna(subset=["product_id", "product_name", "category", "loaded_at"])
    return _first_per_key(complete, ["product_id", "loaded_at"], [F.col(c).asc_nulls_first() for c in _PRODUCT_TIE])


def product_history(snapshots: DataFrame) -> DataFrame:
    """Every span of time in which a product kept its name, category and list price.

    ``valid_to`` is the start of the product's next version, null for its
    last; ``loads`` counts the loads that confirmed the version.  A value that
    returns later opens a new version.
    """
    in_order = Window.partitionBy("product_id").orderBy("loaded_at")
    told = F.struct("product_name", "category", "price")
    numbered = (product_loads(snapshots).withColumn("_new", (~told.eqNullSafe(F.lag(told).over(in_order))).cast("int"))
                .withColumn("_version", F.sum("_new").over(in_order)))
    spans = numbered.groupBy("product_id", "_version").agg(
        F.min("loaded_at").alias("valid_from"), F.min(told).alias("_told"), F.count(F.lit(1)).alias("loads"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return spans.select("product_id", "valid_from", following.alias("valid_to"), "_told.*", "loads")


def clean_products(snapshots: DataFrame) -> DataFrame:
    """The curated product dimension: id, name, category, list price and stock."""
    return current_products_full(snapshots).select(*schemas.PRODUCT_COLUMNS)


_VERSION_TIE = ["product_name", "description", "category", "price", "stock_quantity",
                "seller_id", "image"]


def latest_version(snapshots: DataFrame) -> DataFrame:
    """Newest load per product whatever its contents (incomplete rows included)."""
    order = [F.col("loaded_at").desc()] + [F.col(c).asc_nulls_first() for c in _VERSION_TIE]
    return _first_per_key(snapshots.where(F.col("product_id").isNotNull()), ["product_id"], order)


def current_customers(exports: DataFrame) -> DataFrame:
    """Each customer's row in the latest export that contains it (copies count once)."""
    order = [F.col("export_year").desc(), F.col("export_month").desc()] + [
        F.col(c).asc_nulls_first() for c in ("email", "first_name", "last_name", "phone",
                                             "created_at")]
    return _first_per_key(exports.where(F.col("customer_id").isNotNull()), ["customer_id"], order)


def clean_customers(exports: DataFrame) -> DataFrame:
    """One row per e-mail address (exact text), taken from the newest export.

    Ties go to the smallest customer id, then the smallest names, phone and
    creation time.  A customer id may appear under several addresses.
    """
    order = [F.col("export_year").desc(), F.col("export_month").desc(),
             F.col("customer_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ("first_name", "last_name", "phone", "created_at")]
    return (_first_per_key(exports.where(F.col("email").isNotNull()), ["email"], order)
            .select(*schemas.CUSTOMER_COLUMNS))
