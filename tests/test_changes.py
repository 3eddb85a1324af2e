"""The request-log operators against one-request-at-a-time oracles."""

import pytest

from tests import bruteforce
from basketry.plans import changes, ingest


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_patch_customers_matches_sequential(spark, root):
    want = bruteforce.patch_customers(root)
    got = {r["customer_id"]: r.asDict() for r in changes.patch_customers(spark, root).collect()}
    assert set(got) == set(want)
    for cid, row in want.items():
        for f in ("first_name", "last_name", "email", "phone"):
            assert got[cid][f] == row[f], (cid, f)


def test_patch_sellers_matches_sequential(spark, root):
    want = bruteforce.patch_sellers(root)
    got = {r["seller_id"]: r.asDict() for r in changes.patch_sellers(spark, root).collect()}
    assert set(got) == set(want)
    for sid, row in want.items():
        for f in ("name", "email", "phone", "address"):
            assert got[sid][f] == row[f], (sid, f)


def test_reserve_stock_matches_sequential(spark, root):
    want, _ = bruteforce.stock_replay(root, with_cancels=False)
    got = {r["seq"]: (r["accepted"], r["stock_after"])
           for r in changes.reserve_stock(spark, root).collect()}
    assert got == want
    assert all(after is None or after >= 0 for _, after in got.values())


def test_stock_ledger_matches_sequential(spark, root):
    _, want = bruteforce.stock_replay(root, with_cancels=True)
    got = {r["product_id"]: r["stock_quantity"] for r in changes.stock_ledger(spark, root).collect()}
    assert got == want


def test_seed_customers_matches_sequential(spark, root):
    want = sorted(bruteforce.seed_customers(root))
    got = sorted((r["customer_id"], r["first_name"], r["last_name"], r["email"])
                 for r in ingest.seed_customers(spark, root).collect())
    assert got == want
