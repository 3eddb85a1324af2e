"""Reports on the whole request log, every request judged against what all earlier ones left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import ids
from basketry.operators import events, marts, requestlog
from basketry.operators.changes import EARLIEST, LATEST, cancellations
from basketry.plans.changes import State, stored
from basketry.session import new_run_dir


class Replay:
    """The judged log of one folder; every step is written below ``out`` once."""

    def __init__(self, spark: SparkSession, root: str, out: str | None = None):
        self.spark, self.before = spark, State(spark, root)
        self.out = out or new_run_dir(spark, "request_log")
        self.log = self.write(requestlog.parse_log(self.before.requests), "_work/log")
        people = (self.before.customers.select(F.lit("customer").alias("entity"), F.col("customer_id").alias("owner"), "email")
                  .unionByName(self.before.sellers.select(F.lit("seller").alias("entity"), F.col("seller_id").alias("owner"), "email")))
        self.people, self.lives = requestlog.judge_people(self.log, self.write(people, "_work/stored"), f"{self.out}/_work/people")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return stored(self.spark, df, f"{self.out}/{name}")

    def of(self, entity: str, action: str) -> DataFrame:
        return self.log.where((F.col("entity") == entity) & (F.col("action") == action))

    def customer_versions(self) -> DataFrame:
        return self.write(requestlog.versions(self.log, self.people, self.lives, "customer", self.before.customers, "customer_id"), "customer_history")

    def run(self, run_id: str | None = None) -> dict[str, DataFrame]:
        """The tables after the last request, the outcome of every request, refused requests and outgoing events."""
        run_id = run_id or ids.new_run_id()
        before = self.before
        products = self.write(before.products, "_work/products")
        purchases = self.write(before.purchases, "_work/purchases")
        product_outcome, product_lives = requestlog.judge_products(self.log, products)
        product_outcome, product_lives = self.write(product_outcome, "_work/product_outcome"), self.write(product_lives, "_work/product_lives")
        bought, stock = requestlog.judge_purchases(self.log, products, product_outcome, product_lives, self.lives, purchases, f"{self.out}/_work/bought")
        bought = self.write(bought, "_work/purchase_outcome")

        reasons = self.people.select("seq", "reason").unionByName(product_outcome).unionByName(bought.select("seq", "reason")).withColumn("_judged", F.lit(True))
        outcome = self.write(self.log.select("seq", "entity", "action", "target_id").join(reasons, "seq", "left").select(
            "seq", "entity", "action", "target_id", F.when(F.col("_judged").isNull(), "invalid").otherwise(F.col("reason")).alias("reason"))
            .withColumn("accepted", F.col("reason").isNull()), "outcome")
        accepted = self.log.join(outcome.where("accepted").select("seq"), "seq", "left_semi")

        def of(entity: str, action: str) -> DataFrame:
            return accepted.where((F.col("entity") == entity) & (F.col("action") == action))

        customers = self.customer_versions()
        sellers = self.write(requestlog.versions(self.log, self.people, self.lives, "seller", before.sellers, "seller_id"), "_work/seller_history")
        new_products = of("product", "create").select(
            ids.uuid_from(run_id, F.lit("product"), F.col("seq")).alias("product_id"), F.col("name").alias("product_name"), "description", "category",
            "price", F.col("stock").alias("stock_quantity"), "image", "seller_id", "seq")
        new_purchases = (of("purchase", "create").select("seq", "customer_id", "product_id", "seller_id", "quantity", F.col("requested_at").alias("purchase_ts"))
                         .join(bought.drop("reason"), "seq").withColumn("purchase_id", ids.uuid_from(run_id, F.lit("purchase"), F.col("seq"))))
        result = {
            "customers": self.write(customers.where("to_seq IS NULL").select(*schemas.CUSTOMER_COLUMNS), "customers"),
            "sellers": self.write(sellers.where("to_seq IS NULL").select(*schemas.SELLER_COLUMNS), "sellers"),
            "products": self.write(self._products(products, of("product", "replace"), product_lives, stock, new_products), "products"),
            "purchases": self.write(self._purchases(purchases, new_purchases, product_lives), "purchases"),
            "customer_history": customers, "outcome": outcome, "purchase_outcome": bought, "log": self.log,
            "rejected": self.write(outcome.where("NOT accepted").drop("accepted"), "rejected"),
        }
        result["events"] = self.write(self._events(of, customers, sellers, new_products, new_purchases), "events")
        return result

    def _ended(self, entity: str) -> DataFrame:
        """Deleted customers or sellers: key and request."""
        return self.lives.where((F.col("entity") == entity) & (F.col("end_seq") < LATEST)).select(
            F.col("owner").alias(f"{entity}_id"), F.col("end_seq").alias(f"_{entity}_end"))

    def _products(self, products: DataFrame, replacements: DataFrame, lives: DataFrame, stock: DataFrame, new: DataFrame) -> DataFrame:
        last = replacements.groupBy(F.col("target_id").alias("product_id")).agg(F.max(F.struct(
            "seq", F.col("name").alias("product_name"), "description", "category", "price", "image")).alias("_r"))
        replaced = ["product_name", "description", "category", "price", "image"]
        kept = (products.join(lives.where(F.col("end_seq") == LATEST), "product_id", "left_semi").join(last, "product_id", "left").join(stock, "product_id", "left")
                .withColumns({f: F.when(F.col("_r").isNotNull(), F.col(f"_r.{f}")).otherwise(F.col(f)) for f in replaced})
                .withColumn("stock_quantity", F.coalesce(F.col("stock").cast("int"), "stock_quantity")).withColumn("seq", F.lit(EARLIEST)))
        columns = [*schemas.PRODUCT_FULL_COLUMNS, "seq"]
        return (kept.select(*columns).unionByName(new.select(*columns)).join(self._ended("seller"), "seller_id", "left")
                .withColumn("seller_id", F.when(F.coalesce(F.col("_seller_end") > F.col("seq"), F.lit(False)), None).otherwise(F.col("seller_id")))
                .select(*schemas.PRODUCT_FULL_COLUMNS))

    def _purchases(self, purchases: DataFrame, new: DataFrame, lives: DataFrame) -> DataFrame:
        """Purchases not cancelled; references to records deleted after a purchase was stored are null."""
        first, _ = cancellations(self.log, purchases)
        rows = (purchases.join(first.select(F.col("target_id").alias("purchase_id")), "purchase_id", "left_anti")
                .unionByName(new, allowMissingColumns=True)
                .join(self._ended("customer"), "customer_id", "left").join(self._ended("seller"), "seller_id", "left")
                .join(lives.where(F.col("end_seq") < LATEST).withColumnRenamed("end_seq", "_product_end"), "product_id", "left"))

        def kept(entity: str):
            gone = F.coalesce(F.col(f"_{entity}_end") > F.coalesce("seq", F.lit(EARLIEST)), F.lit(False))
            return F.when(~gone, F.col(f"{entity}_id")).alias(f"{entity}_id")

        return rows.select("seq", "purchase_id", kept("customer"), kept("product"), kept("seller"), "quantity", "price_at_time", "total_price",
                           "purchase_ts", "purchased_at")

    def _events(self, of, customers: DataFrame, sellers: DataFrame, new_products: DataFrame, new_purchases: DataFrame) -> DataFrame:
        customer, seller = (versions.withColumnRenamed("from_seq", "seq") for versions in (customers, sellers))
        inserted = (of("customer", "create").select("seq", "entity").join(customer.withColumnRenamed("customer_id", "new_id"), "seq")
                    .unionByName(of("seller", "create").select("seq", "entity").join(seller.withColumnRenamed("seller_id", "new_id"), "seq"), allowMissingColumns=True)
                    .unionByName(new_products.select("seq", F.lit("product").alias("entity"), F.col("product_id").alias("new_product_id"), F.col("product_name").alias("name"),
                                                     "description", "category", "price", F.col("stock_quantity").alias("stock"), "image"), allowMissingColumns=True))
        patched = of("customer", "patch").select("seq", "target_id").join(customer, "seq")
        replaced = of("product", "replace").withColumnsRenamed({"name": "product_name", "stock": "stock_quantity"})
        deleted = of("customer", "delete").unionByName(of("product", "delete"))
        return events.change_events(inserted, patched, replaced, deleted, new_purchases, of("purchase", "delete"))


def purchases_after_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The purchase table after the last request; all other tables, refusals and events are written beside it."""
    return Replay(spark, root, out).run()["purchases"]


def rejected_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every refused request with the first reason that applies."""
    return Replay(spark, root, out).run()["rejected"]


def losses(tables: dict[str, DataFrame]) -> DataFrame:
    """What products missed for lack of stock, by the tables of a replayed log."""
    refused = tables["purchase_outcome"].where("reason = 'Not enough stock available'").select("seq", "price_at_time")
    missed = tables["log"].select("seq", "product_id", "quantity", "requested_at").join(refused, "seq")
    return marts.stockout_losses(missed, tables["products"])


def stockout_losses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Purchases, units and revenue that each product missed because it had run out."""
    return losses(Replay(spark, root, out).run())


def customer_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of every customer with all its fields; customer events are written beside it."""
    return Replay(spark, root, out).run()["customer_history"].select(
        "customer_id", "from_seq", "to_seq", "first_name", "last_name", "email", "phone", "created_at")


def apply_change_requests(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every request in the log."""
    return Replay(spark, root).run()["outcome"].select("seq", "entity", "action", "target_id", "accepted", "reason")


def change_events(spark: SparkSession, root: str) -> DataFrame:
    """The outgoing event of every accepted change."""
    return Replay(spark, root).run()["events"]
