"""Windows and rollups over the purchase topic against a Python oracle."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from basketry.plans import live
from tests import bruteforce


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root_and_windows(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, bruteforce.sliding_windows(root)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_purchases_hourly(spark, root_and_windows):
    root, want = root_and_windows
    got = {(r["product_category"], r["window_start"]): (r["cnt"], r["total_amount"],
                                                        r["total_quantity"])
           for r in live.purchases_hourly(spark, root).collect()}
    assert set(got) == set(want)
    for k, (cnt, amount, qty) in want.items():
        g = got[k]
        assert g[0] == cnt and _close(g[1], amount) and g[2] == qty, k


def test_top_categories(spark, root_and_windows):
    root, want = root_and_windows
    totals = defaultdict(int)
    for (cat, _), (cnt, _, _) in want.items():
        totals[cat] += cnt
    expected = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r["product_category"], r["total_cnt"])
           for r in live.top_categories(spark, root).collect()]
    assert got == expected


def test_hourly_and_weekly_patterns(spark, root_and_windows):
    root, want = root_and_windows
    hourly = defaultdict(lambda: [0, 0.0, 0])
    weekly = defaultdict(lambda: [0, 0.0, 0])
    for (cat, start), (cnt, amount, _) in want.items():
        for table, key in ((hourly, (start.hour, cat)), (weekly, (start.isoweekday(), cat))):
            table[key][0] += cnt
            if amount is not None:
                table[key][1] += amount
                table[key][2] += 1
    for df, table, col in ((live.hourly_sales_patterns(spark, root), hourly, "hour_of_day"),
                           (live.weekly_sales_patterns(spark, root), weekly, "day_of_week")):
        got = {(r[col], r["product_category"]): (r["total_cnt"], r["avg_sales"])
               for r in df.collect()}
        assert set(got) == set(table)
        for k, (cnt, total, n) in table.items():
            assert got[k][0] == cnt
            assert _close(got[k][1], total / n if n else None)


def test_monthly_trends_and_category_stats(spark, root_and_windows):
    root, want = root_and_windows
    monthly = defaultdict(lambda: [0, 0.0])
    stats = defaultdict(lambda: [0, 0, 0.0])
    for (cat, start), (cnt, amount, _) in want.items():
        monthly[(start.strftime("%Y-%m"), cat)][0] += cnt
        monthly[(start.strftime("%Y-%m"), cat)][1] += amount or 0.0
        stats[cat][0] += 1
        stats[cat][1] += cnt
        stats[cat][2] += amount or 0.0
    got = {(r["year_month"], r["product_category"]): (r["total_cnt"], r["total_amount"])
           for r in live.monthly_sales_trends(spark, root).collect()}
    assert set(got) == set(monthly)
    for k, (cnt, amount) in monthly.items():
        assert got[k][0] == cnt and _close(got[k][1], amount)
    rows = live.category_stats(spark, root).collect()
    assert [r["product_category"] for r in rows] == \
        [c for c, _ in sorted(stats.items(), key=lambda kv: (-kv[1][2], kv[0]))]
    top = live.top_categories_by_amount(spark, root).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert [r["product_category"] for r in top] == [r["product_category"] for r in rows[:5]]


def test_hourly_activity_and_latest_hours(spark, root_and_windows):
    root, want = root_and_windows
    since = dt.datetime(2026, 12, 30)
    per_hour = defaultdict(lambda: [0, 0.0])
    for (_, start), (cnt, amount, _) in want.items():
        if start >= since:
            h = start.replace(minute=0)
            per_hour[h][0] += cnt
            per_hour[h][1] += amount or 0.0
    got = [(r["hour"], r["purchases"], r["amount"])
           for r in live.hourly_activity(spark, root).collect()]
    assert [g[0] for g in got] == sorted(per_hour)
    for h, p, a in got:
        assert p == per_hour[h][0] and _close(a, per_hour[h][1])
    latest = [r["hour"] for r in live.latest_hours(spark, root).collect()]
    assert latest == sorted(per_hour)[-5:]


def test_retention_keeps_open_windows(spark, root_and_windows):
    from basketry.operators import windows

    root, want = root_and_windows
    as_of = dt.datetime(2027, 1, 20, tzinfo=dt.timezone.utc)
    kept = windows.apply_retention(live.purchases_hourly(spark, root), as_of).collect()
    limit = dt.datetime(2027, 1, 20) - dt.timedelta(days=30)
    expected = {k for k in want if k[1] + dt.timedelta(hours=1) > limit}
    assert {(r["product_category"], r["window_start"]) for r in kept} == expected
    again = windows.apply_retention(windows.apply_retention(
        live.purchases_hourly(spark, root), as_of), as_of).count()
    assert again == len(expected)
