"""Batch reports against the SQL that states what they return."""

import pytest
from tests.compare import duck

ORDERED = {"top_products", "paginate", "product_page"}
NAMES = ["category_sales", "category_sales_weighted", "join_products", "clean_products",
         "clean_purchases", "clean_customers", "customer_rfm", "top_products",
         "daily_purchase_stats", "monthly_purchase_stats", "latest_version", "filter_products",
         "product_page", "paginate", "filter_purchases", "lookup_by_key", "check_references",
         "load_with_rejects", "purchase_facts", "seller_sales", "customer_cohorts", "rfm_scores",
         "paid_vs_list_price", "product_history", "net_sales"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root_and_con(request):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, duck(root)


def test_revenue_definitions_differ(spark):
    """Unit price sums for the category mart, price times quantity for daily statistics."""
    import datetime as dt

    from basketry.operators import marts
    rows = [("a", 1, "p", 1, 3, 10.0, dt.datetime(2025, 1, 1, 10), dt.date(2025, 1, 1), "n", "C",
             1.0, 1),
            ("b", 1, "p", 1, 1, 20.0, dt.datetime(2025, 1, 1, 11), dt.date(2025, 1, 1), "n", "C",
             1.0, 1)]
    schema = ("purchase_id string, customer_id long, product_id string, seller_id long, "
              "quantity int, price_at_time double, purchased_at timestamp, purchase_date date, "
              "product_name string, category string, price double, stock_quantity int")
    joined = spark.createDataFrame(rows, schema)
    assert marts.category_sales(joined).first()["total_revenue"] == 30.0
    daily = marts.daily_purchase_stats(joined).first()
    assert daily["total_revenue"] == 50.0 and daily["avg_price"] == 15.0


def test_clean_purchases_keeps_rows_differing_only_in_id(spark):
    import datetime as dt

    from basketry.operators import clean
    t = dt.datetime(2025, 1, 1, 10)
    rows = [("x", 1, "p", 1, 1, 5.0, t, dt.date(2025, 1, 1)),
            ("x", 1, "p", 1, 1, 5.0, t, dt.date(2025, 1, 1)),
            ("y", 1, "p", 1, 1, 5.0, t, dt.date(2025, 1, 1)),
            (None, 1, "p", None, None, None, t, dt.date(2025, 1, 1)),
            (None, None, "p", 1, 1, 5.0, t, dt.date(2025, 1, 1))]
    schema = ("purchase_id string, customer_id long, product_id string, seller_id long, "
              "quantity int, price_at_time double, purchased_at timestamp, purchase_date date")
    out = clean.clean_purchases(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["purchase_id"] or "") for r in out) == ["", "x", "y"]
