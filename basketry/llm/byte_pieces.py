"""Encode and decode texts with a byte-level vocabulary run as a sentencepiece model.

The model is written straight from the vocabulary, without training: every
byte becomes one letter, every byte string a piece of such letters, and the
score is the negative rank, so the highest-scoring merge is the
lowest-ranking one.  The normaliser changes nothing.  Pre-tokens are encoded
one by one; decoding maps pieces back to their bytes.

Null texts count as empty and have no ids; repeated rows give repeated
results; an empty table gives none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.secrets import SPLIT, load_ranks
from basketry.llm.staging import bounded_batches
from basketry.llm.tokens import SpacedEncoder, pack_ids

#: Bytes are written as the 256 letters from here on, none of which any normaliser or splitter treats specially.
FIRST_LETTER = 0x100


def serialise(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a sentencepiece BPE model whose ids are the ranks; ranks must be 0, 1, 2, ..."""
    from sentencepiece import sentencepiece_model_pb2 as model_format

    pieces = sorted(ranks, key=ranks.get)
    if [ranks[p] for p in pieces] != list(range(len(pieces))):
        raise ValueError("ranks must be consecutive from 0")
    model = model_format.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=letters(piece), score=-rank, type=model_format.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def letters(data: bytes) -> str:
    return "".join(chr(FIRST_LETTER + b) for b in data)


class ByteCodec:
    """Encodes texts to packed ids and decodes them."""

    def __init__(self, path: str, split: str = SPLIT):
        import regex
        from sentencepiece import SentencePieceProcessor

        self._ranks = load_ranks(path)
        self._bytes = sorted(self._ranks, key=self._ranks.get)
        self._model = SentencePieceProcessor(model_proto=serialise(self._ranks))
        self._split = regex.compile(split)
        self._letters = {b: chr(FIRST_LETTER + b) for b in range(256)}
        self.encode = SpacedEncoder(self._whole, self._piece)

    def _piece(self, token: str) -> bytes:
        data = token.encode()
        if (rank := self._ranks.get(data)) is not None:
            return pack_ids([rank])
        return pack_ids(self._model.encode(data.decode("latin-1").translate(self._letters)))

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self._piece, self._split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, its packed ``ids`` and the ``decoded`` bytes."""
    return _coded(docs, vocabulary, key, text, "ids binary, decoded binary", lambda ids, decoded: (ids, decoded))


def digest_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count and SHA-256 of ids and of decoded bytes, without shipping either."""
    def digests(ids: bytes, decoded: bytes) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _coded(docs, vocabulary, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _coded(docs: DataFrame, vocabulary: str, key: str, text: str, schema: str, result) -> DataFrame:
    bounded_batches(docs.sparkSession)
    names = [field.split()[0] for field in schema.split(", ")]

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = ByteCodec(vocabulary)
        for batch in batches:
            ids = [codec.encode(value) if value else b"" for value in batch["_text"]]
            out = pd.DataFrame([result(i, codec.decode(i)) for i in ids], columns=names)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kept = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"))
    return kept.mapInPandas(code, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {schema}")
