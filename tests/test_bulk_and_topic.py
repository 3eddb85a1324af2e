"""Bulk validation, admission, dump parsing and topic decoding against Python oracles."""

import os

import pytest

from basketry.plans import ingest, live
from tests import bruteforce


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_validate_records_matches_python_rules(spark, root):
    want = bruteforce.validate_records(root)
    got = {(r["request_id"], r["position"]): list(r["errors"])
           for r in ingest.validate_records(spark, root).collect()}
    assert got == want


def test_admit_customers_first_email_wins(spark, root):
    want = bruteforce.admit_customers(root)
    got = {(r["request_id"], r["position"]): (r["admitted"], r["error"])
           for r in ingest.admit_customers(spark, root).collect()}
    assert got == want


def test_load_summary_counts_add_up(spark, root):
    admissions = bruteforce.admit_customers(root)
    for r in ingest.load_summary(spark, root).collect():
        mine = [v for (rid, _), v in sorted(admissions.items()) if rid == r["request_id"]]
        assert r["success_count"] + r["error_count"] == len(mine)
        assert (r["errors"] is None) == (r["error_count"] == 0)
        if r["errors"]:
            assert list(r["errors"]) == [e for ok, e in mine if not ok]


def test_bulk_load_customers_ids_follow_the_table(spark, root):
    rows = ingest.bulk_load_customers(spark, root).collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids))
    admitted = sum(1 for ok, _ in bruteforce.admit_customers(root).values() if ok)
    current = bruteforce.current_customers(bruteforce.duck(root))
    top = max(current)
    assert sorted(i for i in ids if i > top) == list(range(top + 1, top + admitted + 1))


def test_parse_customer_dump_matches_regex(spark, root):
    import re

    con = bruteforce.duck(root)
    pat = re.compile(r"INSERT INTO customers \(customer_id, first_name, last_name, email, "
                     r"created_at\) VALUES \(([0-9]+), '([^']+)', '([^']+)', '([^']+)', "
                     r"'([^']+)'\);")
    want = {}
    for line_no, line in con.execute("SELECT line_no, line FROM customer_dump").fetchall():
        m = pat.search(line)
        if m:
            want[line_no] = (int(m.group(1)), m.group(2), m.group(3), m.group(4))
    got = {r["line_no"]: (r["customer_id"], r["first_name"], r["last_name"], r["email"])
           for r in ingest.parse_customer_dump(spark, root).collect()}
    assert got == want


def test_decode_purchases_matches_json_module(spark, root):
    want = bruteforce.decode_messages(root)
    got = {r["msg_offset"]: (r["kind"], r["customer_id"], r["product_id"], r["seller_id"],
                             r["quantity"], r["price_at_time"])
           for r in live.decode_purchases(spark, root).collect()}
    assert got == want


def test_windows_total_six_times_events(spark, root):
    from pyspark.sql import functions as F

    events = live.categorised_events(spark, root).count()
    hourly = live.purchases_hourly(spark, root).agg(F.sum("cnt")).first()[0]
    totals = live.hourly_category_totals(spark, root).agg(F.sum("cnt")).first()[0]
    assert hourly == 6 * events and totals == events
