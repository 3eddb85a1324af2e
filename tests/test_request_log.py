"""Creates, replacements, deletes, pricing and cancellations against sequential oracles."""

import os

import pytest

from basketry.plans import changes
from tests import bruteforce


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_insert_records(spark, root):
    want = bruteforce.insert_records(root)
    rows = changes.insert_records(spark, root).collect()
    got = {r["seq"]: (r["accepted"], r["reason"], r["new_id"]) for r in rows}
    assert got == want
    products = [r for r in rows if r["entity"] == "product" and r["accepted"]]
    assert all(r["new_product_id"] for r in products)
    assert len({r["new_product_id"] for r in products}) == len(products)


def test_replace_products(spark, root):
    want = bruteforce.replace_products(root)
    got = {r["product_id"]: [r["product_name"], r["description"], r["category"], r["price"],
                             r["stock_quantity"], r["image"], r["seller_id"]]
           for r in changes.replace_products(spark, root).collect()}
    assert got == want


def test_delete_records_nulls_references(spark, root):
    gone = bruteforce.delete_records(root)
    rows = changes.delete_records(spark, root).collect()
    con = bruteforce.duck(root)
    n_clean = con.execute("""SELECT count(*) FROM (SELECT DISTINCT * FROM raw_purchases
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
          AND purchased_at IS NOT NULL)""").fetchall()[0][0]
    assert len(rows) == n_clean
    assert not any(r["customer_id"] is not None and str(r["customer_id"]) in gone["customer"]
                   for r in rows)
    assert not any(r["seller_id"] is not None and str(r["seller_id"]) in gone["seller"]
                   for r in rows)
    assert not any(r["product_id"] in gone["product"] for r in rows)


def test_price_purchases(spark, root):
    want = bruteforce.price_purchases(root)
    got = {r["seq"]: (r["status"], r["total_price"], r["purchased_at"])
           for r in changes.price_purchases(spark, root).collect()}
    assert set(got) == set(want)
    for seq, (status, total, t) in want.items():
        g = got[seq]
        assert g[0] == status, seq
        if status == "priced":
            assert g[2] == t, seq
            assert (g[1] is None) == (total is None), seq
        if total is not None:
            assert abs(g[1] - total) < 1e-6, seq


def test_create_purchases_statuses(spark, root):
    priced = bruteforce.price_purchases(root)
    reserved, _ = bruteforce.stock_replay(root, with_cancels=False)
    rows = changes.create_purchases(spark, root).collect()
    for r in rows:
        status = priced[r["seq"]][0]
        if status == "priced":
            status = "accepted" if reserved[r["seq"]][0] else "insufficient_stock"
        assert r["status"] == status, r["seq"]
        assert (r["purchase_id"] is not None) == (status == "accepted")
        if status == "accepted":
            assert r["stock_after"] == reserved[r["seq"]][1]


def test_cancel_purchases(spark, root):
    want = bruteforce.cancel_purchases(root)
    got = {r["product_id"]: (r["units_returned"], r["stock_quantity"])
           for r in changes.cancel_purchases(spark, root).collect()}
    assert got == want


def test_reserve_stock_writes_products_with_new_stock(spark, root):
    import tempfile

    out = tempfile.mkdtemp(prefix="reserve-")
    reserved = changes.reserve_stock(spark, root, out=out).collect()
    products = {r["product_id"]: r["stock_quantity"]
                for r in spark.read.parquet(f"{out}/products").collect()}
    _, final = bruteforce.stock_replay(root, with_cancels=False)
    touched = {r["product_id"] for r in reserved if r["stock_after"] is not None}
    assert all(products[p] == final[p] for p in touched)
    assert all(products[p] >= 0 for p in touched)
