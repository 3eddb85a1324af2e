"""Keep the purchase fact table up to date without writing unchanged dates again.

Dates of which the table does not hold all purchases in STAGE are built anew.
Where only products have changed since, the stored rows get the new product
columns; as they lie by date already, they need no shuffle.  The products that
the table was last written with are kept beside it and replaced after it, so
what a stopped run left undone is found and done by the next one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import enrich
from basketry.sources import files, sinks

DATE_PARTS = ["year", "month", "day"]

#: Up to so many products, about 200 MB, go to every executor, which saves a shuffle of all purchases by product.
SENT_PRODUCTS = 1_000_000

_DETAILS = [c for c in schemas.PRODUCT_COLUMNS if c != "product_id"]


def _facts_by_date(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Facts of ``purchases``, clustered by date; if products are few, before the longer rows are made."""
    if products.count() <= SENT_PRODUCTS:
        by_date = sinks.spread(purchases.select(*schemas.PURCHASE_COLUMNS), ["purchase_date"])
        return enrich.purchase_facts(by_date, F.broadcast(products))
    return sinks.spread(enrich.purchase_facts(purchases, products), DATE_PARTS)


def _of_dates(rows: DataFrame, date: F.Column, dates: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of some dates, or with ``left_anti`` of all others; null is a date of its own."""
    return rows.join(F.broadcast(dates.select(F.col("purchase_date").alias("_date"))), date.eqNullSafe(F.col("_date")), how)


def _grown_dates(daily: DataFrame, stored: DataFrame) -> DataFrame:
    """Dates of which the fact table does not hold as many purchases as the daily statistics count."""
    held = stored.groupBy(F.make_date(*DATE_PARTS).alias("_date")).agg(F.count(F.lit(1)).alias("_held"))
    return (daily.join(held, F.col("purchase_date").eqNullSafe(F.col("_date")), "left")
            .where(~F.col("total_purchases").eqNullSafe(F.col("_held"))).select("purchase_date"))


def _changed_products(products: DataFrame, before: DataFrame) -> DataFrame:
    """``product_id`` and, as ``_now``, the current columns of products that are new or differ from ``before``."""
    now, then = (df.select("product_id", F.struct(*_DETAILS).alias(name)) for df, name in ((products, "_now"), (before, "_then")))
    return now.join(then, "product_id", "full").where(~F.col("_now").eqNullSafe(F.col("_then"))).select("product_id", "_now")


def _renew_products(stored: DataFrame, changed: DataFrame, grown: DataFrame, path: str) -> None:
    """Give the stored facts of changed products their new columns; ``grown`` dates are left out."""
    few, date = changed.count() <= SENT_PRODUCTS, F.make_date(*DATE_PARTS)
    changed = F.broadcast(changed) if few else changed
    dates = _of_dates(stored.join(changed, "product_id", "left_semi").select(date.alias("purchase_date")).distinct(),
                      F.col("purchase_date"), grown, "left_anti")
    renewed = _of_dates(stored, date, dates).join(changed.withColumn("_changed", F.lit(True)), "product_id", "left").select(
        *[F.when(F.col("_changed"), F.col("_now")[c]).otherwise(F.col(c)).alias(c) if c in _DETAILS else c for c in stored.columns])
    sinks.replace_partitions(renewed if few else sinks.spread(renewed, DATE_PARTS), path, DATE_PARTS)


def bring_facts_up_to_date(staged: DataFrame, products: DataFrame, daily: DataFrame, folder: str) -> None:
    """Make ``folder``/purchases hold every staged purchase with its current product columns.

    ``staged`` has ``purchase_date``, ``daily`` the number of staged purchases
    of every date as ``total_purchases``.
    """
    spark, path, known = staged.sparkSession, f"{folder}/purchases", f"{folder}/products"
    sinks.replace_table(products, f"{folder}/products_new")
    products = spark.read.schema(products.schema).parquet(f"{folder}/products_new")
    if not files.exists(f"{known}/_SUCCESS"):
        sinks.replace_table(_facts_by_date(staged, products), path, DATE_PARTS, clustered=True)
        sinks.replace_table(products, known)
        return
    stored = spark.read.schema(enrich.purchase_facts(staged, products).schema).parquet(path)
    changed = _changed_products(products, spark.read.schema(products.schema).parquet(known)).persist(StorageLevel.MEMORY_AND_DISK)
    grown = _grown_dates(daily, stored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added, renewed = not grown.isEmpty(), not changed.isEmpty()
        if renewed:
            _renew_products(stored, changed, grown, path)
        if added:
            sinks.replace_partitions(_facts_by_date(_of_dates(staged, F.col("purchase_date"), grown), products), path, DATE_PARTS)
    finally:
        changed.unpersist()
        grown.unpersist()
    if renewed:
        sinks.replace_table(products, known)
