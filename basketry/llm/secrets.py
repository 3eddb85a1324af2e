"""Find secrets in texts by pattern and by how badly a tokenizer compresses them.

Three patterns find assigned passwords and keys, access keys and long hex
strings.  On top, long runs of key characters are encoded with a byte-level
vocabulary: words and identifiers take few tokens, random strings about one
for every two characters.  The parts between separators are also judged on
their own, so that words around a random string do not hide it.  Known digests
and identifiers are left out.

Positions count code points, ends are exclusive.  Null and empty texts have
no secrets; repeated rows give repeated results; an empty table gives none.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches, lean

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")  # whole runs, long ones only
MIN_ASSIGNED, MIN_ACCESS = 6, 20
KINDS = ("assign", "access", "hex", "random")

#: All key characters in a row, and what stands between separators there.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
PART = re.compile(r"[A-Za-z0-9]{16,}")
#: A number, or a word in plain case with a short number behind it.
WORD = re.compile(r"[0-9]+|(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}")
#: A run of key characters that mixes letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
#: Fewest characters a token covers in ordinary text; random strings stay below.
MIN_CHARS_PER_TOKEN = 2.2
#: UUIDs and hex digests (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512), optionally named.
KNOWN = re.compile(
    r"(?:[A-Za-z0-9]+[-_=])?(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-9A-Fa-f]{128}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{32})")
#: Words, numbers and dates joined by separators: file names, slugs, constants.
IDENTIFIER = re.compile(r"[-_/+=]*(?:[A-Za-z]{2,}[0-9]{0,4}|[0-9]{1,8})(?:[-_/+=]+(?:[A-Za-z]{2,}[0-9]{0,4}|[0-9]{1,8}))*[-_/+=]*")

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
Span = tuple[int, int, int]


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def token_counter(path: str) -> Callable[[str], int]:
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=load_ranks(path), special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def base_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of every pattern match, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def looks_random(run: str, count: Callable[[str], int]) -> bool:
    """Whether a run of key characters, or a long part of it, takes too many tokens for its length."""
    def dense(text: str) -> bool:
        return len(text) < MIN_CHARS_PER_TOKEN * count(text)

    if KNOWN.fullmatch(run):
        return False
    return (CANDIDATE.fullmatch(run) is not None and not IDENTIFIER.fullmatch(run) and dense(run)
            or any(not WORD.fullmatch(part) and not KNOWN.fullmatch(part) and dense(part) for part in PART.findall(run)))


def random_spans(text: str, known: list[Span], count: Callable[[str], int]) -> list[Span]:
    """Runs outside ``known`` spans that look random as a whole or in part."""
    return [(m.start(), 3, m.end()) for m in RUN.finditer(text)
            if not any(a < m.end() and m.start() < b for a, _, b in known) and looks_random(m[0], count)]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and spans of every document; ``vocabulary`` is a rank file every node can read."""
    bounded_batches(docs.sparkSession)

    @lean
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(vocabulary)
        for batch in batches:
            rows = []
            for value in batch["_text"]:
                value = value or ""
                base = base_spans(value)
                kinds = [kind for _, kind, _ in base]
                rows.append((*map(kinds.count, range(3)), hashlib.sha256(joined(base).encode()).hexdigest(),
                             joined(sorted(base + random_spans(value, base, count)))))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kept = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"))
    return kept.mapInPandas(scan, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
                                  "n_hex long, base_sha256 string, spans string")


def redact(text: str, spans: str, mark: str = "[SECRET]") -> str:
    """``text`` with every listed span replaced; overlapping spans become one mark."""
    out, done = [], 0
    for start, end in sorted(tuple(map(int, span.split(":")[1:])) for span in spans.split(",") if span):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with secrets replaced in ``text``; all other columns and rows stay."""
    bounded_batches(docs.sparkSession)

    @lean
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(vocabulary)
        for texts in batches:
            out = []
            for value in texts:
                if value:
                    base = base_spans(value)
                    value = redact(value, joined(base + random_spans(value, base, count)))
                out.append(value)
            yield pd.Series(out, dtype=object)

    return docs.withColumn("text", F.pandas_udf(clean, "string")("text"))
