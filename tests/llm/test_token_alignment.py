"""Aligned tokens against whole texts encoded by the libraries themselves."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pytest

from basketry.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, odd spaces, special tokens' names, controls and other scripts."""
    rng = random.Random(4)
    words = ["".join(rng.choice("etaoinshéß,.'12A\n") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    odd = [None, "", " ", "  ", "a ", " a", "a  b   c", "\n x\n\n  y \n", "a▁b", "<s> </s> <|endoftext|> <0x41>", "\x00 \x1c \x1f x\x1d y", "中文 日本 語",
           "a   b  c", "it's we'll x's", "{\r\n}\r\n", "🙂 🙂🙂", "é ​ z", "x" * 3000, "\t\t if x :\n\t\t\ty"]
    return odd + [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)] + ["a b"] * 5


def plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    byte = {letter: bytes([b]) for b, letter in enumerate(token_alignment.byte_letters())}
    found = []
    for text in texts:
        groups, links = [], []
        if text:
            a = [(i, b"".join(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                ends = []
                for tokens in (a, b):
                    at, of = 0, {}
                    for i, data in tokens:
                        at += len(data)
                        of[at] = i
                    ends.append(of)
                start = 0
                for end in sorted(ends[0].keys() & ends[1].keys()):
                    groups.append("|".join(",".join(str(i) for at, i in of.items() if start < at <= end) for of in ends))
                    links.append((ends[0][end], ends[1][end]))
                    start = end
                found.append((len(a), len(b), groups, links))
                continue
        found.append((0, 0, groups, links))
    count = Counter(pair for *_, links in found for pair in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(groups), len(links), sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in found]


def test_links_match_whole_texts_encoded_by_the_libraries(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS links", "'x' AS groups").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.rate_links(docs, *FILES).collect()}
    want = plain(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert want[texts.index("a▁b")][:2] == (0, 0) and sum(w[0] for w in want) > 1000


def test_remembered_words_take_little_memory():
    """100,000 made-up words: a few bytes each, not Python objects."""
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(10_000)) for _ in range(10)]
    aligner = token_alignment.Aligner(*FILES)
    tracemalloc.start()
    try:
        for text in texts:
            aligner([text])
        assert tracemalloc.get_traced_memory()[0] < 5_000_000
    finally:
        tracemalloc.stop()


def test_an_empty_table_has_no_links(spark):
    assert token_alignment.rate_links(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
    only_empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, token_alignment.rate_links(only_empty, *FILES).collect())) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
