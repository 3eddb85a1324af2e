"""Shared lines and source divergence against plain versions of the same rules, on small made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.llm import divergence, shared_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, n_lines long"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: a few lines shared by many, one hot source, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéЖ") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(60)]
    out = []
    for i in range(240):
        own = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(rng.randint(0, 6))]
        own += rng.choices(lines, k=rng.randint(0, 5))
        rng.shuffle(own)
        own = [rng.choice(["", " ", "\t\v"]) + (line.upper() if rng.random() < 0.1 and line.isascii() else line) + rng.choice(["", "\r", " "]) for line in own]
        out.append((i, "\n".join(own), rng.choice(["en", "de", None, "xx"]), rng.choice(["a", "a", "a", "b", "ç", None]), 0, "l", 1))
    odd = [None, "", "\n", "\n\n\n", "z" * 39, "z" * 40 + "\n" + "z" * 40, " " + "z" * 40, "word " * 9000]
    out += [(1000 + i, text, "odd", f"s{i % 3}", None, None, None) for i, text in enumerate(odd)]
    out += [(2000, None, "none", "only", None, None, None), (2001, " 12 ", "none", "other", None, None, None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_lines(rows):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), line) if len(line) >= 40 else None

    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k: max(ids) for k, ids in holders.items() if k is not None and len(ids) >= 5}
    out = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if gone.get(key(line), i) == i]
        out[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return out


def test_shared_lines_match_a_plain_count(docs, rows, empty):
    want = plain_lines(rows)
    got = {r["doc_id"]: tuple(r)[1:] for r in shared_lines.drop_shared_lines(docs).collect()}
    assert got == want and sum(w[2] for w in want.values()) > 50
    assert shared_lines.drop_shared_lines(empty).count() == 0


def test_full_filters_change_no_result(docs, rows, monkeypatch):
    """Filters with far too few bits let nearly every line through; the exact count decides alike."""
    monkeypatch.setattr(shared_lines, "LINE_BITS", 1)
    monkeypatch.setattr(shared_lines, "SEGMENT_BITS", 1 << 6)
    monkeypatch.setattr(shared_lines, "MOST_BITS", 1 << 8)
    assert {r["doc_id"]: tuple(r)[1:] for r in shared_lines.drop_shared_lines(docs).collect()} == plain_lines(rows)


def test_copies_of_a_row_count_each(spark):
    line = "a line that is long enough to count, made up"
    docs = spark.createDataFrame([(1, line)] * 4 + [(2, line + "\nx"), (None, line)], "doc_id long, text string")
    got = sorted((tuple(r) for r in shared_lines.drop_shared_lines(docs).collect()), key=str)
    assert got == [(1, "", 1, 1)] * 4 + [(2, line + "\nx", 2, 0), (None, line, 1, 0)]


def plain_divergence(rows):
    scale, pattern = 10**9, re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    held, count, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]
        lang, source = lang or "", source or ""
        held[lang].update(set(found))
        count[lang, source].update(found)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= 3]
        everyone = sum((count[lang, s] for s in sources), Counter())

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + scale * (counter[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(count[lang, s]) for s in sources}, shares(everyone)
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1) if part == "pair" or rank <= 200]
    return sorted(out)


def test_divergence_matches_plain_arithmetic(docs, rows, empty):
    want = plain_divergence(rows)
    assert sorted(map(tuple, divergence.compare_sources(docs).collect())) == want
    assert {(lang, part) for lang, _, part, *_ in want} >= {("en", "pair"), ("en", "term"), ("none", "pair")}
    assert divergence.compare_sources(empty).count() == 0


def test_divergence_in_many_shards_and_rounds(docs, rows, monkeypatch):
    for name, value in {"SHARD_COUNTS": 100, "ROUND_TERMS": 150, "REMEMBERED": 50}.items():
        monkeypatch.setattr(divergence, name, value)
    assert sorted(map(tuple, divergence.compare_sources(docs).collect())) == plain_divergence(rows)


def test_perfect_hash_is_minimal_and_knows_its_words():
    rng = random.Random(2)
    words = list({rng.randbytes(rng.randint(1, 9)).replace(b" ", b"_") for _ in range(5000)})
    table = divergence.PerfectHash.load(*divergence.PerfectHash(words).dump())
    assert sorted(table(words)) == list(range(len(words)))
    assert set(table([w + b"!!!!!!!!!!" for w in words])) == {-1}


def test_shares_do_not_overflow():
    counts = np.array([0, 10**12, 4 * 10**14])
    assert divergence.shares(counts, 5 * 10**14, 7).tolist() == [1 + 10**9 * (int(c) + 1) // (5 * 10**14 + 7) for c in counts]
