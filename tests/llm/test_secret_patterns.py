"""Secret patterns against a scan that walks through the text character by character."""

import hashlib
import os
import random
import string

from basketry.llm import secrets

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
VALUE = set(string.ascii_letters + string.digits + "+/_.=-")
CAPITAL, HEX = set(string.ascii_uppercase + string.digits), set("0123456789abcdef")


def run_end(text, at, chars):
    while at < len(text) and text[at] in chars:
        at += 1
    return at


def assigned(text, at):
    """End and value length of an assignment that starts at ``at``; None without one."""
    for name in NAMES:
        if "".join(c.lower() if c.isascii() else c for c in text[at:at + len(name)]) != name:
            continue
        i = at + len(name)
        i += text[i:i + 1] in ("'", '"')
        i = run_end(text, i, " ")
        if text[i:i + 1] not in (":", "="):
            continue
        i = run_end(text, i + 1, " ")
        i += text[i:i + 1] in ("'", '"')
        end = run_end(text, i, VALUE)
        if end > i:
            return end, end - i
    return None


def plain_spans(text):
    found, at = [], 0
    while at < len(text):
        end, size = assigned(text, at) or (at + 1, 0)
        if size >= 6:
            found.append((at, 0, end))
        at = end
    for kind, start, chars, least in ((1, "AKIA", CAPITAL, 20), (2, "", HEX, 24)):
        at = 0
        while at < len(text):
            end = run_end(text, at, chars) if text.startswith(start, at) else at
            if end - at >= least:
                found.append((at, kind, end))
            at = max(end, at + 1)
    return sorted(found)


def test_patterns_match_a_plain_scan(spark):
    """All texts are random pieces made up for the test; none is a real credential."""
    rng = random.Random(12)
    pieces = [*NAMES, "PassWord", "API_Key", "toKen", "ſecret", "=", ":", " ", "\t", "\n", '"', "'", "==", "é", "😀", "AKIA", "AKIAKIA", "x", "abc.def",
              "0123456789ab", "cdef01234567", "DEADBEEF", "Q7XJ2MZP4LKD9TRW", "-", "hunter"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(3000)] + [None, "", "token=" * 50]
    assert sum(bool(plain_spans(t or "")) for t in texts) > 1000
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_spans(texts[row["doc_id"]] or "")
        kinds = [kind for _, kind, _ in want]
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in want)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(map(kinds.count, range(3))), texts[row["doc_id"]]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), texts[row["doc_id"]]
