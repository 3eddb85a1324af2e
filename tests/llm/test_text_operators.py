"""Text operators against plain versions of the same rules, on small made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
import tracemalloc
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import (byte_pieces, embedding_forest, language_model, packing, quality, repeats, secrets, shingle_join,
                          staging, suffixes, token_files, tokens, toxicity)
from basketry.llm.components import components
from basketry.llm.wordhash import WordHasher

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, _group string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts(n=120, seed=3):
    """Random prose with copies, edited copies, repeats inside a text, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(n)]
    for i in range(0, n, 5):
        edited = prose[i].split(" ")
        edited[rng.randrange(len(edited))] = "edited"
        prose[(i + 7) % n] = " ".join(edited)
    prose[1] = prose[2]
    return [None, "", " \n\t ", "x" * 450, "ab " * 200, "Straße   ²\x1c 中文 ", *prose, " ".join(rng.choices(words, k=9000))]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns have names that operators also use inside.
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"host{i % 3}", None, "p", "g") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for _ in range(2000):
        text = bytes(rng.choice(b"abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 16)))
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeats_match_every_window_compared(docs, texts, empty):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        left = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest())
    assert {k: tuple(r)[1:] for k, r in by_id(repeats.digest_remains(docs)).items()} == want
    assert sum(w[1] for w in want.values()) > 1000
    assert repeats.remove_repeats(docs).columns == docs.columns and repeats.digest_remains(empty).count() == 0


def test_runs_with_short_repeats_inside_are_noticed():
    rng, twice = random.Random(11), 0
    for size in [*range(1, 70, 3), 80, 120] * 12:
        length = 100 + rng.randint(size, 3 * size)
        text = rng.randbytes(150) + (rng.randbytes(size) * (length // size + 1))[:length] + rng.randbytes(150)
        places = {}
        for of, start, windows, _, _, inner in zip(*repeats.Runs()([rng.randbytes(130), text, rng.randbytes(90)])):
            for i in range(start, start + windows) if of == 1 else ():
                places.setdefault((start, text[i:i + 100]), []).append(inner)
        twice += sum(len(inner) > 1 for inner in places.values())
        assert all(inner[0] for inner in places.values() if len(inner) > 1), size
    assert twice > 1000


def test_a_passage_of_very_many_documents_is_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(5)
    shared = "".join(rng.choices("abcdef ", k=160))
    texts = ["".join(rng.choices("ghijkl ", k=120)) + shared + "".join(rng.choices("mnopqr ", k=120)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, want = set(), {}
    for i, text in enumerate(texts):
        again = [s for s in range(len(text) - 99) if text[s:s + 100] in seen]
        seen.update(text[s:s + 100] for s in range(len(text) - 99))
        want[i] = "".join(c for k, c in enumerate(text) if not any(s <= k < s + 100 for s in again))
    sort = repeats.repeated_windows

    def bounded(pieces, places):
        assert sum(map(len, pieces)) <= 20_000
        return sort(pieces, places)

    monkeypatch.setattr(repeats, "SORT_BYTES", 20_000)
    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    assert {i: r["text"] for i, r in by_id(repeats.remove_repeats(docs)).items()} == want


def test_learning_frees_the_words_that_earlier_tasks_remembered(spark, monkeypatch):
    """Run in this process instead of a worker, on made-up documents."""
    encoder = tokens.byte_level_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder("some made up words")
    gone, frame = weakref.ref(encoder), type(spark.range(1))
    del encoder

    def here(df, function, schema):
        list(function(iter([df.toPandas()])))
        raise StopIteration

    monkeypatch.setattr(frame, "mapInPandas", here)
    docs = spark.createDataFrame([(1, "some made up words")], "doc_id long, text string")
    with pytest.raises(StopIteration):
        toxicity.read_labelled(docs, docs.selectExpr("doc_id", "1 AS toxic"), "doc_id", "text", "toxic")
    assert gone() is None


def test_a_worker_returns_the_memory_of_a_finished_task():
    def used():
        with open("/proc/self/smaps_rollup") as file:
            return int(re.search(r"\nPss_Anon:\s+(\d+)", file.read())[1]) >> 10

    @staging.lean
    def work(batches):
        for size in batches:
            held = [np.ones(size, np.uint8) for _ in range(2000)]  # too small to be mapped one by one
            last.append(np.ones(size, np.uint8))
            yield len(held)

    last, before = [], used()
    assert list(work([50_000])) == [2000]
    assert used() - before < 30


def test_only_stretches_that_recur_are_sorted(monkeypatch):
    rng = random.Random(6)
    shared, sizes = rng.randbytes(150), []
    texts = [rng.randbytes(400) + bytes([i]) + shared + bytes([i]) + rng.randbytes(400) for i in range(50)] + [shared[20:140] + rng.randbytes(30)]
    sort = repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda text: sizes.append(len(text)) or sort(text))
    found = repeats.repeated_windows(texts, [(i, 7) for i in range(51)])
    assert sorted(found) == [(i, 408, 51) for i in range(1, 50)] + [(50, 7, 21)]
    assert sum(sizes) < 300


def test_repeated_rows_are_one_document_to_repeats(spark):
    text = "".join(random.Random(2).choices("abcdef ", k=300))
    rows = repeats.digest_remains(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in rows) == [(1, 0), (1, 0), (2, 300)]


def test_similar_components_match_all_pairs(docs, texts, empty):
    def shingled(text):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in SPACE.findall(text or "")]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = list(map(shingled, texts))
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = by_id(shingle_join.similar_components(docs))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert len(set(label)) < len(label) - 5
    assert shingle_join.similar_components(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(500, 400), (500, 500)], "a long, b long"))
    got = {r["id"]: r["component"] for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def test_quality_measures_match_plain_counts(docs, texts, empty):
    for i, row in by_id(quality.apply_rules(docs)).items():
        text = texts[i] or ""
        words = SPACE.findall(text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        inside = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(8)}
        lines = [line for line in text.split("\n") if SPACE.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.apply_rules(empty).count() == 0


def test_hosts_that_mostly_fail_take_their_documents_along(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(3 if i % 10 and i < 200 else 40)), "bad" if i < 200 else "good") for i in range(400)]
    kept = {r["doc_id"]: r["kept"] for r in quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in range(200)) and all(kept[i] for i in range(200, 400))


def test_secrets_are_found_and_redacted(spark, empty):
    # All credentials here are made up for the test.
    path = vocabulary("byte_bpe_50k.tiktoken")
    text = 'é password = "hunter42x" and AKIA' + "Q7" * 9 + " key 9fK2xQ7vLmZ4pR8tYw3cBn6D commit 0123456789abcdef0123456789abcdef01234567 the_long_identifier_name_2024"
    rows = by_id(secrets.find_secrets(spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "token=short")], "doc_id long, text string"), path))
    kinds = [span.split(":")[0] for span in rows[1]["spans"].split(",")]
    assert kinds == ["assign", "access", "random", "hex"] and rows[1]["n_hex"] == 1
    assert rows[2]["spans"] == rows[3]["spans"] == rows[3 + 1]["spans"] == ""
    assert rows[1]["base_sha256"] == hashlib.sha256(",".join(
        s for s in rows[1]["spans"].split(",") if not s.startswith("random")).encode()).hexdigest()
    clean = secrets.redact(text, rows[1]["spans"])
    assert "hunter42x" not in clean and "the_long_identifier_name_2024" in clean and clean.count("[SECRET]") == 4
    assert secrets.redact_secrets(empty, path).columns == empty.columns


def test_words_around_a_random_string_do_not_hide_it():
    # All credentials here are random and made up for the test.
    rng, count = random.Random(8), secrets.token_counter(vocabulary("byte_bpe_50k.tiktoken"))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    for before in ("", "https_production_database_connection_", "/download/reports/archive/customer/"):
        for size in (16, 20, 24, 32):
            for signs in (letters, letters + "0123456789"):
                for _ in range(50):
                    run = before + "".join(rng.choices(signs, k=size))
                    assert secrets.random_spans(f"see {run} there", [], count) == [(4, 3, 4 + len(run))], run
    for plain in ("https_production_database_connection_2024", "getCustomerAccountBalance", "/reports/HttpRequestHandlerFactory/index",
                  "Donaudampfschifffahrtsgesellschaft", "archive/0123456789abcdef0123456789abcdef01234567", "1234567890123456789012"):
        assert secrets.random_spans(plain, [], count) == [], plain


def test_word_by_word_ids_equal_the_library(texts):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    odd = ["".join(rng.choices(["a", "B", " ", "\n", "  ", "é", "'s", "1", "\t", "\x1c", ".", ",", "ß", "İ", "中", "́", "<|endoftext|>", "²"],
                               k=rng.randint(1, 20))) for _ in range(3000)]
    for name, make in (("byte_bpe_50k.json", tokens.byte_level_encoder), ("word_bpe_49k.json", tokens.WordEncoder)):
        library, own = Tokenizer.from_file(vocabulary(name)), make(vocabulary(name))
        library.encode_special_tokens = True
        for text in [t for t in texts if t] + odd:
            assert own(text) == tokens.pack_ids(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_long_lists_of_lines_equal_the_library():
    import tiktoken
    from tokenizers import Tokenizer

    words = "\n".join(f"word{chr(97 + i % 26)}{i}" if i % 3 else "plain" + "ab"[i % 2] * (i % 7) for i in range(5000))
    texts = [words, "before " + words + "\n\nnext\nline after", "\n".join(map(str, range(5000)))]
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    pieces = tiktoken.Encoding("test", pat_str=secrets.SPLIT, mergeable_ranks=secrets.load_ranks(path), special_tokens={})
    library, own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), tokens.byte_level_encoder(vocabulary("byte_bpe_50k.json"))
    codec = byte_pieces.ByteCodec(path)
    for text in texts:
        assert own(text) == tokens.pack_ids(library.encode(text, add_special_tokens=False).ids)
        assert codec.encode(text) == tokens.pack_ids(pieces.encode_ordinary(text))


def test_byte_pieces_round_trip_and_equal_the_library(docs, texts, empty):
    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=secrets.SPLIT, mergeable_ranks=secrets.load_ranks(path), special_tokens={})
    for i, row in by_id(byte_pieces.encode_documents(docs, path)).items():
        text = texts[i] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
    assert byte_pieces.digest_documents(empty, path).count() == 0


def test_packing_keeps_every_token_once(docs, texts, empty):
    path, rows = vocabulary("byte_bpe_50k.json"), {}
    encoder = tokens.byte_level_encoder(path)
    packed = packing.pack_documents(docs, path).collect()
    for r in packed:
        rows.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        ids, at = (encoder(text) if text else b"") + b"\0" * 4, 0
        for r in sorted(rows[i], key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[4 * at:4 * (at + r["length"])])
            at += r["length"]
        assert at == len(ids) // 4
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 2048 and [a for a, _ in sorted(places)] == [0, *ends[:-1]]
    assert len(sequences) <= sum(r["length"] for r in packed) / 2048 + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_best_fit_respects_every_limit():
    lengths = np.random.default_rng(1).integers(1, 200, 500)
    sequence, _ = packing.best_fit(lengths, 1000, max_documents=8, max_attention=150_000)
    assert np.bincount(sequence, lengths).max() <= 1000 and np.bincount(sequence).max() <= 8
    assert np.bincount(sequence, lengths**2).max() <= 150_000


def test_token_shards_answer_like_arrays():
    rng = np.random.default_rng(5)
    for n, kinds in ((1, 1), (512, 3), (3000, 500)):
        ids = rng.integers(0, kinds, n).astype(np.uint32)
        shard = token_files.TokenShard(token_files.TokenShard.write(ids, [7], [n]))
        assert (shard.all() == ids).all() and (shard.read(np.arange(n)) == ids).all()
        for token in (int(ids[0]), 0, kinds + 9000):
            assert shard.count(token) == (ids == token).sum() and (shard.find(token) == np.flatnonzero(ids == token)).all()


def test_stored_tokens_come_back_in_order(spark, docs, texts, empty, tmp_path):
    path, start = vocabulary("word_bpe_49k.json"), 0
    encoder = tokens.WordEncoder(path)
    token_files.write_shards(docs, path, str(tmp_path / "shards"), shard_tokens=500)
    rows = by_id(token_files.read_documents(spark.read.parquet(str(tmp_path / "shards"))))
    for i, text in enumerate(texts):
        ids = (encoder(text) if text else b"") + tokens.pack_ids([2])
        assert tuple(rows[i])[1:] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    token_files.write_shards(empty, path, str(tmp_path / "none"))
    assert token_files.read_documents(spark.read.schema(token_files.SHARD).parquet(str(tmp_path / "none"))).count() == 0


def test_language_model_counts_and_beats_single_words(spark, empty):
    rng, pairs = random.Random(6), [("red", "fox"), ("blue", "sky"), ("green", "leaf"), ("old", "house")]
    texts = [" ".join(word for pair in rng.choices(pairs, k=40) for word in pair) for _ in range(400)] + [None, "Unseen RED"]
    learn = F.pmod("doc_id", F.lit(7)) != 2
    rows = by_id(language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), learn))
    ends = [[w.lower() for w in (t or "").split()] + [None] for t in texts]
    counts = Counter(w for i, words in enumerate(ends) if i % 7 != 2 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    for i, words in enumerate(ends):
        row = rows[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (i % 7 == 2, len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
    held = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)  # both below 0: pairs are learned
    assert language_model.score_documents(empty, learn).count() == 0


def test_word_groups_change_no_count(spark, docs, monkeypatch):
    learn = F.pmod("doc_id", F.lit(7)) != 2
    one = by_id(language_model.score_documents(docs, learn))
    monkeypatch.setattr(language_model, "GROUP_BYTES", 1000)
    many = by_id(language_model.score_documents(docs, learn))
    assert len(one) == len(many) and all(many[i]["n_known"] == r["n_known"] and many[i]["base_score"] == pytest.approx(r["base_score"]) for i, r in one.items())


def test_weight_table_grows_with_the_text():
    sizes = [language_model.table_rows(10**n) for n in range(15)]
    assert sizes == sorted(sizes) and sizes[10] > 16 * sizes[6] and sizes[-1] == language_model.ROWS[1]


def test_toxicity_is_learned_from_single_words(spark, empty):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["nastyword,"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(500)] + [(900, None, None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = by_id(toxicity.score_documents(labelled, toxicity.train(labelled, labelled.filter("doc_id < 400"))))
    right = [(scores[i]["score"] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(400, 500)]
    assert sum(right) >= 95 and 0 <= scores[900]["score"] < toxicity.THRESHOLD
    assert toxicity.train(labelled, labelled.filter("toxic = 0")) is None and toxicity.score_documents(empty, None).count() == 0


def test_hashing_many_texts_takes_little_memory():
    texts = ["some words of an ordinary text " * 30] * 5000
    tracemalloc.start()
    sets = sum(1 for _ in shingle_join.sets_of(WordHasher(), texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sets == len(texts) and peak < 40 << 20


def test_toxicity_is_learned_from_every_labelled_document(spark):
    """Made-up toxic words in ten labelled documents each; a part of the documents would hold most of them too rarely."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=8) + [f"bad{i % 600}word"] * (i < 6000)), int(i < 6000)) for i in range(9000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    new = spark.createDataFrame([(i, f"a b c d bad{i}word e f g h" if i < 600 else "a b c d e f g h") for i in range(700)], "doc_id long, text string")
    scores = by_id(toxicity.score_documents(new, toxicity.train(labelled, labelled.select("doc_id", "toxic"))))
    found = [scores[i]["score"] >= toxicity.THRESHOLD for i in range(700)]
    assert sum(found[:600]) >= 590 and not any(found[600:])


def test_every_language_gets_a_toxicity_threshold(spark):
    """Made-up toxic words of their own in a frequent and a rare language; both are found in documents not learned from."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(900):
        lang, toxic = ("es" if i % 6 == 0 else "en"), rng.random() < 0.25
        own = toxicity.FUNCTION_WORDS[lang].split()
        rows.append((i, " ".join(rng.choices(words, k=25) + own + [f"bad{lang}word"] * toxic), int(toxic), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    scores = by_id(toxicity.score_documents(docs, toxicity.train(docs, docs.filter("doc_id < 600").select("doc_id", "toxic"))))
    for lang in ("en", "es"):
        held = [(scores[i]["score"] >= toxicity.THRESHOLD, t) for i, _, t, of in rows if i >= 600 and of == lang]
        assert sum(hit for hit, t in held if t) >= 0.9 * sum(t for _, t in held) and sum(hit for hit, t in held if not t) <= 0.05 * len(held)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(150, 16))
    vectors = np.concatenate([centres, centres[:100] + rng.normal(scale=0.1, size=(100, 16)), centres[:20], centres[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15)]
    got = {r["vec_id"]: r for r in embedding_forest.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    length = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = length @ length.T >= 0.9
    assert [got[i]["n_links"] for i in range(len(vectors))] == (near.sum(1) - 1).tolist()
    label = np.arange(len(vectors))
    for _ in label:
        label = np.array([label[row].min() for row in near])
    assert [got[i]["component_id"] for i in range(len(vectors))] == label.tolist()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in (900, 901, 902, 903))
    assert embedding_forest.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
