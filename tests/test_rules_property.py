"""Record rules on generated odd records, against the Python statement of the rules."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators import bulk
from tests import bruteforce

# Made-up field values: right and wrong JSON types, edge numbers and odd text.
VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 5), st.integers(2**40, 2**62),
    st.sampled_from([0.0, 3.0, -1.5, 2.5, 1e300]),
    st.sampled_from(["", "a", "x" * 101, "y" * 21, "a@b.co", "a@@b.co", "@b.co", "a b@c.de",
                     "a@b", "a@.b", "a@b.", "2026-12-01T10:00:00", "2026-12-01T10:00:00+00:00",
                     "not a time", "Ünïcødé"]),
    st.lists(st.integers(0, 3), max_size=2),
)
FIELDS = sorted({f for specs in bruteforce.FIELDS.values() for f, _, _ in specs} | {"extra"})
RECORD = st.dictionaries(st.sampled_from(FIELDS), VALUES, max_size=8)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.sampled_from(["purchases", "customers", "products"]),
                          st.lists(RECORD, min_size=1, max_size=6)),
                min_size=1, max_size=40))
def test_record_rules_match_python(spark, requests):
    rows = [(i, entity, dt.datetime(2026, 12, 1), json.dumps({entity: recs}))
            for i, (entity, recs) in enumerate(requests)]
    df = spark.createDataFrame(rows, "request_id long, entity string, received_at timestamp, "
                                     "body string")
    got = {(r["request_id"], r["position"]): list(r["errors"])
           for r in bulk.validate_records(df).collect()}
    want = {(i, p): bruteforce.record_errors(rec, entity)
            for i, (entity, recs) in enumerate(requests) for p, rec in enumerate(recs)}
    assert got == want
