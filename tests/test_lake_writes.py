"""What the jobs write: reruns add nothing, odd values stay visible, half-written files are passed over."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.functions.money import money_avg, money_sum
from basketry.plans import batch, jobs, stores
from basketry.session import ensure_utc
from basketry.sources import messages
from basketry.streaming import live


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_message_is_one_object_and_nothing_else(spark):
    ensure_utc(spark)
    # Payloads made up for this test.
    texts = ['{"customer_id":1}', ' {"customer_id":1} ', '{"customer_id":1} tail', '{"customer_id":1}{"customer_id":2}',
             '{"customer_id":1},{"customer_id":2}', '{"customer_id":1}] x', '{"customer_id":1,"customer_id":7}', "[1]", ""]
    rows = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "msg_offset long, value binary")
    got = {r["msg_offset"]: (r["kind"], r["customer_id"]) for r in messages.decode_purchases(rows).collect()}
    bad = ("malformed", None)
    assert [got[i] for i in range(len(texts))] == [
        ("purchase", 1), ("purchase", 1), bad, bad, bad, bad, ("purchase", 7), bad, bad]


def test_money_beyond_the_decimal_range_shows_in_totals(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", None), ("b", 10.0), ("b", 1e30), ("c", float("inf")), ("c", 1.0), ("d", None)],
                               "k string, v double")
    got = {r["k"]: (r["s"], r["m"]) for r in df.groupBy("k").agg(money_sum(F.col("v")).alias("s"), money_avg(F.col("v")).alias("m")).collect()}
    assert got["a"] == (0.3, 0.15) and got["b"] == (1e30, 5e29)
    assert got["c"] == (float("inf"), float("inf")) and got["d"] == (None, None)


def test_half_written_snapshot_is_passed_over(spark):
    store = tempfile.mkdtemp(prefix="windows-")
    row = spark.sql("""SELECT 'Audio' product_category, timestamp'2026-01-01' window_start, timestamp'2026-01-01 01:00' window_end,
                       2L cnt, 3.0D total_amount, 4L total_quantity""")
    live.upsert_windows(store)(row, 0)
    before = _rows(live.current_windows(spark, store))
    os.makedirs(f"{store}/windows_snapshot/upto=0")
    assert _rows(live.current_windows(spark, store)) == before
    for _ in range(2):  # a replayed batch writes its snapshot again
        live.snapshot_windows(spark, store, 0)
        assert _rows(live.current_windows(spark, store)) == before


@pytest.mark.parametrize("name", ["clean_products", "clean_customers", "clean_purchases", "purchase_facts"])
def test_stored_tables_equal_their_reports(spark, small, name):
    lake = tempfile.mkdtemp(prefix="lake-")
    want = _rows(getattr(batch, name)(spark, small))
    for _ in range(2):
        assert _rows(getattr(stores, name)(spark, small, lake=lake)) == want


def test_daily_job_rerun_adds_nothing(spark, small):
    lake = tempfile.mkdtemp(prefix="daily-")
    first = _rows(jobs.run_daily(spark, small, lake=lake))
    staged = {name: spark.read.parquet(f"{lake}/stage/{name}").count() for name in ("customers", "products", "purchases")}
    assert all(staged.values())
    assert _rows(jobs.run_daily(spark, small, lake=lake)) == first
    assert staged == {name: spark.read.parquet(f"{lake}/stage/{name}").count() for name in staged}
