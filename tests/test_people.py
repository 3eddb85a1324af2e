"""Customer records joined into persons against a plain union of sets."""

import os

import pytest

from basketry.operators.people import merge_customers
from basketry.plans import batch
from tests.compare import duck


def plain_merge(rows):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holder = {}
    for i, email in rows:
        key = (email or "").strip(" ").lower()
        if key:
            a, b = find(i), find(holder.setdefault(key, i))
            root[max(a, b)] = min(a, b)
    persons = {i: find(i) for i in root}
    sizes = list(persons.values())
    return {(i, p, sizes.count(p)) for i, p in persons.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_persons_match_a_plain_union(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = duck(root).execute("SELECT DISTINCT customer_id, email FROM customer_exports WHERE customer_id IS NOT NULL").fetchall()
    got = [tuple(r) for r in batch.merge_customers(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_merge(rows)


def test_long_chains_and_busy_addresses(spark, tmp_path):
    """Addresses made up for the test: a chain of 200 records, one address of 100 records, and records on their own."""
    chain = [(i * 7 % 200, f"{'Link' if side else ' LINK'}-{i + side}@example.com ") for i in range(200) for side in (0, 1)]
    rows = chain + [(1000 + i, "É@example.com" if i % 2 else "é@example.com") for i in range(100)] + [(5000, None), (5001, "  "), (5002, ""), (5003, "e@example.com")]
    got = merge_customers(spark.createDataFrame(rows, "customer_id long, email string"), str(tmp_path / "merge")).collect()
    assert len(got) == 304 and {tuple(r) for r in got} == plain_merge(rows)


def test_no_customers(spark, tmp_path):
    assert merge_customers(spark.createDataFrame([], "customer_id long, email string"), str(tmp_path / "none")).count() == 0
