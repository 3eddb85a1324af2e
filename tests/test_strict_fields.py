"""Field rules on values written by hand."""

import pandas as pd
from pyspark.sql import functions as F

from basketry.functions import jsonfields, rules


def test_emails_hold_no_white_space_at_all(spark):
    # Addresses are made up for the test.
    good, bad = ["a@b.co", "é.x@sub.host.org"], ["a@b.co\n", "a b@c.de", "a@b　.co", "a@b", "a@@b.co", "@b.co"]
    df = spark.createDataFrame([(e,) for e in good + bad], "e string")
    assert {r["e"] for r in df.filter(F.col("e").rlike(rules.EMAIL_PATTERN)).collect()} == set(good)


def test_only_whole_iso_times_are_times(spark):
    good = ["2026-12-01T10:15:00+00:00", "2026-12-01T10:15:00.123456", "2026-12-01 10:15:00Z", "2026-12-01"]
    bad = ["10:15", " 2026-12-01 ", "2026-12-1", "2026-12-01T10:15:00 Europe/Paris", "2026-13-01", ""]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert {r["t"] for r in df.filter(jsonfields.parse_iso_time(F.col("t")).isNotNull()).collect()} == set(good)
