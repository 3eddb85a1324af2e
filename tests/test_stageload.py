"""Stage load over a small made-up RAW layer: every kind of file, null keys, nested folders, a second run."""

import os
import tempfile

import pytest

from basketry.plans import stageload

PURCHASE = ("customer_id long, product_id string, seller_id long, quantity int, price_at_time double, "
            "purchased_at timestamp, day string")
CUSTOMER = "customer_id long, first_name string, last_name string, email string, created_at timestamp, y int, m int"


def _report(df):
    return sorted(((r["entity"], r["partition"], r["verdict"], tuple(r["missing"]), r["staged_rows"]) for r in df.collect()), key=str)


def test_valid_files_reach_stage_and_the_rest_is_reported(spark):
    lake = tempfile.mkdtemp(prefix="stage-load-")
    row = (1, "p", 2, 3, 1.5, None)
    purchases = spark.createDataFrame([(*row, "2026-01-02"), (*row, "2026-01-02"), (*row, None)], PURCHASE)
    purchases.coalesce(1).write.partitionBy("day").parquet(f"{lake}/raw/purchases")
    purchases.drop("seller_id", "quantity").coalesce(1).write.parquet(f"{lake}/raw/purchases/bad")
    open(f"{lake}/raw/purchases/bad/empty.parquet", "wb").close()
    with open(f"{lake}/raw/purchases/bad/text.parquet", "w") as f:
        f.write("made up for the test, not a table")
    with open(f"{lake}/raw/purchases/bad/notes.txt", "w") as f:
        f.write("other files are not looked at")
    (spark.createDataFrame([(1, "A", "B", "a@b.c", None, 2026, 3)], CUSTOMER).coalesce(1)
     .write.partitionBy("y", "m").parquet(f"{lake}/raw/customers"))
    want = sorted([
        ("customers", "2026/3", "valid", (), 1),
        ("purchases", "2026-01-02", "valid", (), 2),
        ("purchases", None, "valid", (), 1),
        ("purchases", "bad", "missing_columns", ("quantity", "seller_id"), 0),
        ("purchases", "bad", "empty", (), 0),
        ("purchases", "bad", "unreadable", (), 0)], key=str)
    assert _report(stageload.load_stage(spark, lake)) == want
    assert _report(stageload.load_stage(spark, lake)) == want
    assert not os.path.exists(f"{lake}/stage/purchases/bad")
    assert spark.read.parquet(f"{lake}/stage/purchases").count() == 3


def test_an_empty_raw_layer_is_an_error(spark):
    with pytest.raises(RuntimeError):
        stageload.load_stage(spark, tempfile.mkdtemp(prefix="stage-load-none-"))
