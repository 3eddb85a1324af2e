"""Topic and window reports against the SQL that states what they return."""

import os

import pytest

from basketry.plans import ingest, expected_sql
from tests.compare import assert_same, duck

ORDERED = {"category_stats", "top_categories_by_amount", "hourly_activity", "latest_hours"}
NAMES = ["decode_purchases", "fill_event_time", "enrich_purchases", "hourly_category_totals",
         "total_records", "category_stats", "top_categories_by_amount", "hourly_activity",
         "latest_hours"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root_and_con(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, duck(root)


def test_parse_customer_dump_matches_sql(spark, root_and_con):
    root, con = root_and_con
    assert_same(ingest.parse_customer_dump(spark, root), con,
                expected_sql("parse_customer_dump"))
