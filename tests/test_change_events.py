"""The whole request log in one order against a walk through it, one request at a time."""

import json
import os
import tempfile
from collections import Counter

import pytest

from basketry.plans import requestlog
from basketry.plans.requestlog import Replay
from tests import bruteforce


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(spark, request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return Replay(spark, root, tempfile.mkdtemp(prefix="log-")).run(), bruteforce.request_log(root), root


def test_refused_requests_and_reasons(both):
    out, (refused, _, _), root = both
    got = {r["seq"]: r["reason"] for r in out["rejected"].collect()}
    assert {k: (got.get(k), refused.get(k)) for k in got.keys() | refused.keys() if got.get(k) != refused.get(k)} == {}
    assert out["outcome"].count() == bruteforce.duck(root).execute("SELECT count(*) FROM change_requests").fetchone()[0]


def test_purchases_after_the_last_request(both):
    out, (_, purchases, _), _ = both
    fields = ("seq", "customer_id", "product_id", "seller_id", "quantity", "price_at_time", "total_price", "purchased_at")

    def rounded(row):
        return tuple(round(x, 6) if isinstance(x, float) else bruteforce._utc(x) if f == "purchased_at" else x for f, x in ((f, row[f]) for f in fields))

    got, want = Counter(map(rounded, out["purchases"].collect())), Counter(map(rounded, purchases))
    assert list((got - want).items())[:3] == list((want - got).items())[:3] == []


def test_customer_versions_follow_each_other(both):
    out, (_, _, versions), _ = both
    fields = ("customer_id", "from_seq", "to_seq", "first_name", "last_name", "email", "phone")
    got = Counter(tuple(r[f] for f in fields) for r in out["customer_history"].collect())
    assert got == Counter(tuple(v[f] for f in fields) for v in versions)
    assert out["customers"].count() == sum(v["to_seq"] is None for v in versions)


def test_one_event_per_accepted_change(both):
    out, (_, _, versions), _ = both
    emitting = {r["seq"] for r in out["outcome"].where("accepted").collect() if not (r["entity"] == "seller" and r["action"] != "create")}
    events = out["events"].collect()
    assert len(events) == len(emitting) and {e["seq"] for e in events} == emitting
    customers = {v["from_seq"]: v for v in versions}
    for e in events:
        body = json.loads(e["value"])
        if e["action"] == "delete" and e["entity"] != "customer":
            assert body == {"id": e["key"], "deleted": True}
        elif e["entity"] == "customer" and e["action"] != "delete":
            now = customers[e["seq"]]
            assert all(body[f] == now[f] for f in ("customer_id", "first_name", "last_name", "email", "phone"))
            assert (body["created_at"] is None) == (now["created_at"] is None)
            assert body.get("operation") == ("update" if e["action"] == "patch" else None)
        elif e["action"] == "create":
            assert e["key"] == str(body["id"])


def test_nothing_names_a_deleted_record(both):
    out, _, _ = both
    deleted = out["outcome"].where("accepted AND action = 'delete'")
    for entity in ("customer", "seller", "product"):
        gone = deleted.where(f"entity = '{entity}'").selectExpr("target_id AS gone")
        assert out["purchases"].join(gone, out["purchases"][f"{entity}_id"].cast("string") == gone["gone"], "left_semi").count() == 0


def test_purchases_missed_for_lack_of_stock(spark, both):
    out, (refused, _, _), root = both
    missed = {seq for seq, reason in refused.items() if reason == "Not enough stock available"}
    want = {}
    for seq, body, time in bruteforce.duck(root).execute("SELECT seq, body, requested_at FROM change_requests WHERE entity = 'purchase' AND action = 'create'").fetchall():
        if seq in missed:
            body = json.loads(body)
            want.setdefault(body["product_id"], []).append((body["quantity"], body.get("price_at_time"), bruteforce._utc(time)))
    left = {r["product_id"]: r["stock_quantity"] for r in out["products"].collect()}
    got = {r["product_id"]: r for r in requestlog.losses(out).collect()}
    assert got.keys() == want.keys()
    for product, requests in want.items():
        row, times = got[product], [t for _, _, t in requests]
        assert (row["missed_purchases"], row["missed_units"], row["stock_left"]) == (len(requests), sum(q for q, _, _ in requests), left.get(product))
        assert (bruteforce._utc(row["first_missed_at"]), bruteforce._utc(row["last_missed_at"])) == (min(times), max(times))
        if all(price for _, price, _ in requests):
            assert row["missed_revenue"] == pytest.approx(sum(q * price for q, price, _ in requests))
