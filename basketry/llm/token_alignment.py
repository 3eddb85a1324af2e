"""Align the tokens that two vocabularies make of the same texts.

Both cut the same bytes, so their tokens meet wherever two of them end at the
same byte of a document.  Those places cut the document into groups, the
smallest stretches that hold whole tokens of both, and the two tokens ending
there are linked.  How often a pair of tokens is linked in the whole corpus
tells which token of one vocabulary stands for which of the other.

All steps work on Arrow arrays of many texts: token lists are flattened,
their lengths added up within each document, and the ends joined.  Tokens never
reach over a space into the next word, so a task encodes a word once and
remembers its ids while it has room, in Arrow arrays of a few bytes a word.

Of two tokens that end together, one is the end of the other.  There are
therefore no more different pairs than the bytes of both vocabularies (about
half a million for the usual ones), and their counts can be broadcast.

Null and empty texts, and texts that one vocabulary does not give back byte by
byte, have no tokens.  Repeated rows count repeatedly; an empty table gives none.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.secrets import SPLIT
from basketry.llm.staging import bounded_batches, lean, stage
from basketry.llm.tokens import byte_letters
from basketry.llm.wordhash import slices

ALIGNED = "n_a long, n_b long, groups string, links array<long>, counts array<struct<pair: long, n: long>>"

#: Characters aligned at a time (one longer text is aligned whole), and words that a task remembers.
SLICE, REMEMBERED = 1 << 19, 400_000

#: A space after white space or at the start, and one after anything else, before which every token ends.
_LOOSE, _BOUNDARY = re.compile(r"(?:^|\s) "), re.compile(r"(?<=\S) ")
#: Characters that all libraries class alike.
_PLAIN = re.compile(r"[\n\x20-\x7e]*")


class BytePieces:
    """A byte-level vocabulary file of the tokenizers library; special tokens' names are plain text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {token["content"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, piece)): i for piece, i in vocabulary["model"]["vocab"].items() if piece not in special}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        # Ids follow the order of merges, so they serve as ranks; this library is the faster one for plain words.
        self._plain = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of every word with a space before it."""
        return [self._plain.encode_ordinary(" " + word) if _PLAIN.fullmatch(word)
                else self._whole.encode(" " + word, add_special_tokens=False).ids for word in words]


class SpacePieces:
    """A sentencepiece model that writes spaces as U+2581 and adds one before a text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        size = self._model.get_piece_size()
        self.pieces = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self._model.id_to_piece, range(size)))]
        self._space = self._model.piece_to_id("▁")

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of every word with a space before it."""
        return [ids if word else [self._space] for word, ids in zip(words, self._model.encode(words, num_threads=1))]


def words(text: str) -> list[str]:
    """``text`` without the spaces before which all tokens end."""
    return _BOUNDARY.split(text) if _LOOSE.search(text) else text.split(" ")


def offsets(ends: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], ends]).astype(np.int32))


class Aligner:
    """Aligns batches of texts under two vocabularies."""

    def __init__(self, first: str, second: str):
        self._vocabularies = BytePieces(first), SpacePieces(second)
        self._lengths = [pa.array([len(piece) for piece in v.pieces], pa.int64()) for v in self._vocabularies]
        self._pieces = [pa.array(v.pieces, pa.binary()) for v in self._vocabularies]
        self._names = pa.array(map(str, range(max(len(v.pieces) for v in self._vocabularies))))
        self._known = self._encode(pa.array([], pa.string()))

    def _encode(self, words: pa.Array) -> list[pa.Array]:
        """The words, their ids under both vocabularies, and whether both give back their bytes."""
        listed = words.to_pylist()
        data = pa.array([f" {word}".encode() for word in listed], pa.binary())
        ids = [pa.array(v.encode(listed), pa.list_(pa.int32())) for v in self._vocabularies]
        given = [pc.binary_join(pa.ListArray.from_arrays(i.offsets, pieces.take(i.values)), b"") for i, pieces in zip(ids, self._pieces)]
        return [words, *ids, pc.and_(*(pc.equal(back, data) for back in given))]

    def _look_up(self, words: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Ids and verdicts of all remembered words, and the place of each of ``words`` among them."""
        if len(self._known[0]) > REMEMBERED:
            self._known = [column.slice(0, 0) for column in self._known]
        place, known = pc.index_in(words, self._known[0]), len(self._known[0])
        new = place.is_null().to_numpy(zero_copy_only=False)
        self._known = [pa.concat_arrays(columns) for columns in zip(self._known, self._encode(words.filter(pa.array(new))))]
        return self._known[1:], np.where(new, known + np.cumsum(new) - 1, place.fill_null(0).to_numpy())

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ``ALIGNED``; the first text's row carries the link counts of all."""
        split = [words(text) if text else [] for text in texts]
        text_of = np.repeat(np.arange(len(texts)), list(map(len, split)))
        distinct = pa.array([word for of_text in split for word in of_text], pa.string()).dictionary_encode()
        (*ids, whole), place = self._look_up(distinct.dictionary)
        number = place[distinct.indices.to_numpy()]
        broken = np.bincount(text_of[~whole.to_numpy(zero_copy_only=False)[number]], minlength=len(texts)) > 0
        number, text_of = number[~broken[text_of]], text_of[~broken[text_of]]

        a, b = (self._ends(of_words, number, text_of, lengths) for of_words, lengths in zip(ids, self._lengths))
        links = a.join(b, ["text", "end"], join_type="inner", right_suffix="_b").sort_by("row")
        pair = pc.add(pc.shift_left(links["id"], 32), links["id_b"]).combine_chunks()
        counts = pa.table({"pair": pair}).group_by("pair").aggregate([([], "count_all")])

        joined = [pc.binary_join(pa.ListArray.from_arrays(offsets(links[row].to_numpy() + 1), self._names.take(tokens["id"].combine_chunks())), ",")
                  for tokens, row in ((a, "row"), (b, "row_b"))]
        last = offsets(np.cumsum(np.bincount(links["text"].to_numpy(), minlength=len(texts))))
        groups = pc.binary_join(pa.ListArray.from_arrays(last, pc.binary_join_element_wise(*joined, "|")), ";")
        partial = pa.StructArray.from_arrays([counts["pair"].combine_chunks(), counts["count_all"].combine_chunks()], ["pair", "n"])
        return [*(pa.array(np.bincount(tokens["text"].to_numpy(), minlength=len(texts))) for tokens in (a, b)), groups,
                pa.ListArray.from_arrays(last, pair), pa.ListArray.from_arrays(offsets(np.full(len(texts), len(partial))), partial)]

    @staticmethod
    def _ends(of_words: pa.Array, number: np.ndarray, text_of: np.ndarray, lengths: pa.Array) -> pa.Table:
        """Every token's text, the byte of that text where it ends, its id and its place among all tokens."""
        tokens = of_words.take(pa.array(number))
        ids, text = tokens.flatten().cast(pa.int64()), text_of[pc.list_parent_indices(tokens).to_numpy()]
        end = pc.cumulative_sum(lengths.take(ids)).to_numpy()
        before = np.concatenate([[0], end])[np.searchsorted(text, text)]  # bytes of all earlier texts
        return pa.table({"text": text, "end": end - before, "id": ids, "row": np.arange(len(ids))})


def align_documents(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and, for every text, its token numbers, groups and links.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2``; ``links`` holds one number a
    link, the first vocabulary's id above the lower 32 bits and the second's in
    them.  ``counts`` adds up to the links of the whole table.
    """
    bounded_batches(docs.sparkSession)
    kept = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"))

    @lean
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(texts, SLICE):
                aligner = aligner or Aligner(first, second)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *aligner(texts[start:end])],
                                                 ["doc_id", "n_a", "n_b", "groups", "links", "counts"])

    return kept.mapInArrow(align, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def rate_links(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its token, group and link numbers, a digest of its groups, and how common its links are.

    ``n_best`` counts links to the token of the first vocabulary that is most
    often linked with that of the second; ``count_sum`` adds up the links'
    numbers in the whole table.
    """
    spark = docs.sparkSession
    aligned = stage(align_documents(docs, first, second, key, text).select(
        "doc_id", "n_a", "n_b", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links", "counts"), "token-links")
    totals = aligned.select(F.inline("counts")).groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toArrow()
    pairs, counts = totals["pair"].to_numpy(), totals["n"].to_numpy()
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    shared = spark.sparkContext.broadcast((pairs, counts, counts == highest[pairs & 0xFFFFFFFF]))

    @lean
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.cumsum(pc.list_value_length(links).to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[np.concatenate([[0], ends])]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(4)), *map(pa.array, sums), pa.array(np.diff(ends, prepend=0))], names)

    names = ["doc_id", "n_a", "n_b", "groups_sha256", "n_best", "count_sum", "n_links"]
    schema = f"doc_id {aligned.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, groups_sha256 string, n_best long, count_sum long, n_links long"
    return aligned.drop("counts").mapInArrow(rate, schema).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
