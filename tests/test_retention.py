"""Clean-up of stored windows and rollups."""

import datetime as dt

from basketry.plans import retention

AS_OF = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_each_table_has_its_own_lifetime(spark, tmp_path):
    store = str(tmp_path)
    windows = [("a", at(2026, 1, 30, 23), at(2026, 1, 31)), ("b", at(2026, 1, 30, 23, 10), at(2026, 1, 31, 0, 10)), ("c", None, None)]
    retention.store_table(spark.createDataFrame(windows, "product_category string, window_start timestamp, window_end timestamp"), store, "purchases_hourly")
    refreshed = [at(2025, 3, 1), at(2025, 3, 2), at(2025, 3, 3), at(2025, 12, 1), at(2025, 12, 2), at(2025, 12, 3)]
    for name in list(retention.LIFETIMES)[1:]:
        retention.store_table(spark.createDataFrame(list(enumerate(refreshed)), "n int, updated_at timestamp"), store, name)

    counts = {(r["table_name"], r["month"]): (r["stored_rows"], r["kept_rows"]) for r in retention.clean_up(spark, store, AS_OF).collect()}
    assert counts["purchases_hourly", dt.date(2026, 1, 1)] == (2, 1)
    kept = {name: sorted(r[0] for r in retention.stored_table(spark, store, name).collect()) for name in retention.LIFETIMES}
    # 31 January 00:00 and 30 days is 2 March 00:00 exactly, so that window has just expired.
    assert kept == {"purchases_hourly": ["b", "c"], "top_categories": [5], "hourly_sales_patterns": [5],
                    "weekly_sales_patterns": [5], "monthly_sales_trends": [2, 3, 4, 5]}
    # A refresh in the first instant of a month covers the month before.
    assert counts["monthly_sales_trends", dt.date(2025, 2, 1)] == (1, 0) and counts["monthly_sales_trends", dt.date(2025, 3, 1)] == (2, 1)

    versions = {name: retention.newest_version(store, name) for name in retention.LIFETIMES}
    again = retention.clean_up(spark, store, AS_OF).collect()
    assert all(r["stored_rows"] == r["kept_rows"] for r in again)
    assert versions == {name: retention.newest_version(store, name) for name in retention.LIFETIMES}
