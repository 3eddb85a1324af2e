"""End-to-end jobs: reruns change nothing and totals add up."""

import os
import tempfile

from pyspark.sql import functions as F

from basketry.plans import batch, ingest, jobs, stores


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_run_marts_rerun_changes_nothing(spark, sf001):
    lake = tempfile.mkdtemp(prefix="marts-")
    first = _rows(jobs.run_marts(spark, sf001, lake=lake))
    marts_first = {m: _rows(spark.read.parquet(f"{lake}/marts/{m}"))
                   for m in ("customer_rfm", "top_products")}
    second = _rows(jobs.run_marts(spark, sf001, lake=lake))
    assert first == second == _rows(batch.category_sales(spark, sf001))
    for m, rows in marts_first.items():
        assert _rows(spark.read.parquet(f"{lake}/marts/{m}")) == rows
    curated = spark.read.parquet(f"{lake}/curated/products")
    assert curated.count() == batch.clean_products(spark, sf001).count()


def test_run_daily_counts_landed_and_staged_rows(spark, sf001):
    lake = tempfile.mkdtemp(prefix="daily-")
    daily = jobs.run_daily(spark, sf001, lake=lake)
    total = daily.agg(F.sum("total_purchases")).first()[0]
    raw = batch.daily_purchase_stats(spark, sf001).agg(F.sum("total_purchases")).first()[0]
    landed = stores.land_purchase_stream(spark, sf001).count()
    assert total == raw + landed
    facts = spark.read.parquet(f"{lake}/facts/purchases")
    assert facts.count() == raw + landed


def test_run_daily_lands_only_new_files(spark, sf001):
    """A source grows by a file with ten rows: ten purchases more, and nothing on a rerun or after a stop half-way."""
    import shutil

    from basketry.sources.tables import Tables

    root, lake = tempfile.mkdtemp(prefix="growing-"), tempfile.mkdtemp(prefix="daily-")
    table = os.path.join(root, "raw_purchases.parquet")
    source = Tables(spark, sf001).raw_purchases
    rows = spark.createDataFrame(source.where("purchased_at IS NOT NULL").limit(200).collect(), source.schema)

    def run():
        changed = jobs.run_daily_changes(spark, root, lake).collect()
        return sum(r["total_purchases"] for r in spark.read.parquet(f"{lake}/marts/daily").collect()), len(changed)

    rows.write.parquet(table)
    assert run()[0] == 200
    rows.limit(10).write.mode("append").parquet(table)
    total, changed = run()
    assert total == 210 and 1 <= changed <= 10
    assert run() == (210, 0)
    rows.limit(3).write.mode("append").parquet(table)
    assert run()[0] == 213
    # As if the last load had been planned but stopped while it was written.
    for layer in ("raw", "stage"):
        shutil.rmtree(f"{lake}/{layer}/purchases/load=3")
    rows.limit(4).write.mode("append").parquet(table)
    assert run()[0] == 217
    assert spark.read.parquet(f"{lake}/raw/purchases").count() == 217


def test_run_ingest_lands_each_record_once(spark, sf001):
    lake = tempfile.mkdtemp(prefix="ingest-")
    accepted = ingest.default_bulk_purchases(spark, sf001).count()
    assert jobs.run_ingest(spark, sf001, lake=lake).count() == accepted
    assert jobs.run_ingest(spark, sf001, lake=lake).count() == accepted
    refused = spark.read.parquet(os.path.join(lake, "refused")).count()
    taken = ingest.default_bulk_purchases(spark, sf001).select("request_id").distinct().count()
    from basketry.sources.tables import Tables
    requests = Tables(spark, sf001).bulk_requests.where(F.col("entity") == "purchases").count()
    assert refused + taken == requests


def test_export_customers_replaces_the_month(spark, sf001):
    lake = tempfile.mkdtemp(prefix="export-")
    once = stores.export_customers(spark, sf001, lake=lake).count()
    twice = stores.export_customers(spark, sf001, lake=lake).count()
    from basketry.sources.tables import Tables
    customers = Tables(spark, sf001).customer_exports.select("customer_id").distinct().count()
    assert once == twice == customers


def test_append_and_overwrite_marts(spark, sf001):
    daily = batch.daily_purchase_stats(spark, sf001).count()
    assert stores.append_mart(spark, sf001).count() == 2 * daily
    assert stores.overwrite_mart(spark, sf001).count() == \
        batch.category_sales(spark, sf001).count()


def test_run_daily_goes_on_with_missing_entities(spark, sf001):
    import shutil

    import pytest

    only_purchases = tempfile.mkdtemp(prefix="partial-")
    shutil.copy(os.path.join(sf001, "raw_purchases.parquet"), only_purchases)
    daily = jobs.run_daily(spark, only_purchases, lake=tempfile.mkdtemp(prefix="daily-"))
    assert daily.agg(F.sum("total_purchases")).first()[0] == \
        batch.daily_purchase_stats(spark, sf001).agg(F.sum("total_purchases")).first()[0]
    with pytest.raises(RuntimeError):
        jobs.run_daily(spark, tempfile.mkdtemp(prefix="empty-"),
                       lake=tempfile.mkdtemp(prefix="daily-"))


def test_land_products_adds_one_file_per_request_each_time(spark, sf001):
    import glob

    lake = tempfile.mkdtemp(prefix="products-")
    once = stores.land_products(spark, sf001, lake=lake).count()
    conformed = ingest.conform_products(spark, sf001)
    requests = conformed.select("request_id").distinct().count()
    assert once == conformed.count()
    files_once = glob.glob(os.path.join(lake, "raw", "products", "load=*", "*.parquet"))
    assert len(files_once) == requests
    twice = stores.land_products(spark, sf001, lake=lake).count()
    assert twice == 2 * once
    files_twice = glob.glob(os.path.join(lake, "raw", "products", "load=*", "*.parquet"))
    assert set(files_once) < set(files_twice) and len(files_twice) == 2 * requests


def test_published_events_round_trip(spark, sf001):
    import datetime as dt
    import json

    rows = batch.clean_purchases(spark, sf001).collect()
    messages = stores.publish_events(spark, sf001).collect()
    assert len(messages) == len(rows) and {m["topic"] for m in messages} == {"purchases"}

    def key(d):
        return tuple(str(d[k]) for k in ("id", "customer_id", "product_id", "seller_id",
                                         "quantity", "price_at_time", "purchased_at"))

    got = sorted(key(json.loads(m["value"])) for m in messages)
    want = sorted(key({"id": r["purchase_id"], "customer_id": r["customer_id"],
                       "product_id": r["product_id"], "seller_id": r["seller_id"],
                       "quantity": r["quantity"], "price_at_time": r["price_at_time"],
                       "purchased_at": r["purchased_at"].replace(tzinfo=dt.timezone.utc)
                       .isoformat(timespec="microseconds")}) for r in rows)
    assert got == want
    assert all(set(json.loads(m["value"])) == {"id", "customer_id", "product_id", "seller_id",
                                              "quantity", "price_at_time", "purchased_at"}
               for m in messages)


def test_empty_customer_table_exports_nothing(spark):
    import datetime as dt

    from basketry import schemas

    empty = spark.createDataFrame([], schemas.CUSTOMER_EXPORTS).select(*schemas.CUSTOMER_COLUMNS)
    target = os.path.join(tempfile.mkdtemp(prefix="export-empty-"), "customers")
    assert stores.export_snapshot(empty, target, dt.datetime(2027, 1, 5)) is False
    assert not os.path.exists(target)
