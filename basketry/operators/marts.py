"""Sales marts over purchases.

Two definitions of revenue coexist on purpose: the category, customer and
product marts sum the unit price, while the daily and monthly statistics
(and the weighted category mart) multiply it by the quantity.  Every money
sum is exact (see ``functions.money``).  Aggregations run partially before
the shuffle, so a hot product or customer is combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import money_avg, money_sum, revenue_sum
from basketry.functions.timeparts import utc_date, utc_month, utc_month_text


def category_sales(joined: DataFrame) -> DataFrame:
    """Per category: unit-price revenue and purchase count."""
    return joined.groupBy("category").agg(
        money_sum(F.col("price_at_time")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_sales"))


def category_sales_weighted(joined: DataFrame) -> DataFrame:
    """Per category: quantity-weighted revenue, purchase count and items."""
    return joined.groupBy("category").agg(
        revenue_sum(F.col("price_at_time"), F.col("quantity")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_sales"),
        F.sum(F.col("quantity").cast("long")).alias("total_items"))


def customer_rfm(joined: DataFrame, as_of: dt.date) -> DataFrame:
    """Raw recency (days), frequency and monetary value per customer."""
    return (joined.groupBy("customer_id").agg(
                F.max("purchased_at").alias("last_purchase"),
                F.count(F.lit(1)).alias("frequency"),
                money_sum(F.col("price_at_time")).alias("monetary"))
            .withColumn("recency",
                        F.datediff(F.lit(as_of), utc_date(F.col("last_purchase"))).cast("int")))


def top_products(joined: DataFrame) -> DataFrame:
    """Every product with purchases, by unit-price revenue (no limit)."""
    return (joined.groupBy("product_id").agg(
                F.count(F.lit(1)).alias("purchase_count"),
                money_sum(F.col("price_at_time")).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()))


def seller_sales(purchases: DataFrame, sellers: DataFrame) -> DataFrame:
    """Unit-price revenue and purchase count of every known seller with purchases."""
    sales = purchases.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        money_sum(F.col("price_at_time")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_sales"))
    return sales.join(sellers.select("seller_id", "name"), "seller_id").select(
        "seller_id", "name", "total_revenue", "total_sales")


def net_sales(joined: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Revenue per category and month with and without cancelled purchases.

    ``cancelled`` holds distinct ``purchase_id`` values.  A month whose
    purchases were all cancelled stays, with a net revenue of 0.
    """
    marked = joined.join(cancelled.withColumn("_cancelled", F.lit(True)), "purchase_id", "left")
    gone, price, quantity = F.col("_cancelled").isNotNull(), F.col("price_at_time"), F.col("quantity")
    return marked.groupBy("category", utc_month(F.col("purchased_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(gone).alias("cancelled"),
        F.coalesce(revenue_sum(price, quantity), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(revenue_sum(F.when(~gone, price), quantity), F.lit(0.0)).alias("net_revenue"))


def stockout_losses(missed: DataFrame, products: DataFrame) -> DataFrame:
    """What each product failed to sell for lack of stock, and what is left of it now.

    ``missed``: product_id, quantity, price_at_time and requested_at of each
    refused purchase.  Stock is null for products that are gone.
    """
    losses = missed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("missed_purchases"), F.sum(F.col("quantity").cast("long")).alias("missed_units"),
        F.coalesce(revenue_sum(F.col("price_at_time"), F.col("quantity")), F.lit(0.0)).alias("missed_revenue"),
        F.min("requested_at").alias("first_missed_at"), F.max("requested_at").alias("last_missed_at"))
    return losses.join(products.select("product_id", F.col("stock_quantity").cast("long").alias("stock_left")), "product_id", "left")


def paid_vs_list_price(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Prices paid and list prices in force at that time, per category and month.

    ``history`` has a product's versions without overlap, so a purchase meets
    one at most, and loads that changed nothing aren't compared.
    """
    v = history.select("product_id", "category", "valid_from", "valid_to", F.col("price").alias("_list"))
    in_force = ((purchases["product_id"] == v["product_id"]) & (F.col("valid_from") <= F.col("purchased_at"))
                & (F.col("valid_to").isNull() | (F.col("purchased_at") < F.col("valid_to"))))
    paid = F.col("price_at_time")
    return (purchases.where(paid > 0).join(v, in_force).where(F.col("_list") > 0)
            .groupBy("category", utc_month(F.col("purchased_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases"), money_sum(paid).alias("paid"),
                 money_sum(F.col("_list")).alias("listed"), F.count_if(paid < F.col("_list")).alias("below_list")))


def _stats(df: DataFrame, key) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum(F.col("quantity").cast("long")).alias("total_items"),
        revenue_sum(F.col("price_at_time"), F.col("quantity")).alias("total_revenue"),
        money_avg(F.col("price_at_time")).alias("avg_price"))


def daily_purchase_stats(purchases: DataFrame) -> DataFrame:
    """Per UTC date of purchase (null times form one row), over uncleaned rows."""
    return _stats(purchases, utc_date(F.col("purchased_at")).alias("purchase_date"))


def monthly_purchase_stats(purchases: DataFrame) -> DataFrame:
    """The daily measures per 'yyyy-MM' month."""
    return _stats(purchases, utc_month_text(F.col("purchased_at")).alias("purchase_month"))
