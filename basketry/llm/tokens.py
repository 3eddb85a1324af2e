"""Token ids of whole texts, with every distinct word encoded about once per Python worker.

Byte-level and word vocabularies never merge across the white space between
two words, so a text's ids are its words' ids in a row.  Encoding a word is
slow and looking one up is fast, and most words of a corpus repeat.  Ids are
kept as little-endian unsigned 32-bit integers, ready to join.
"""

from __future__ import annotations

import gc
import re
import struct
from collections.abc import Callable
from functools import lru_cache

#: Words remembered by one worker; later new words are encoded each time they occur.
REMEMBERED = 500_000

#: Longer units hardly ever repeat and would only fill the memory.
LONGEST = 200

#: Letters of Latin scripts, then punctuation: no merge crosses the two.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|]*)")
#: A space that does not simply come before a word, and the separators on which libraries disagree.
_ODD_SPACE = re.compile(r" (?:\s|$)|^ |[\x1c-\x1f]")
#: A line break between two characters that are no space: no merge crosses it.
_LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
#: Anything but ASCII and the letters of ``_PLAIN``, on whose lower case libraries might disagree.
_ODD_CASE = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def byte_level_letters(text: str, letters: dict[int, str]) -> str:
    """``text``, a word of ``_PLAIN`` with or without a space before it, in the letters of its bytes."""
    if text.isascii():
        return text.replace(" ", letters[32])
    return text.encode().decode("latin-1").translate(letters)


class Remembered(dict):
    """Results of ``encode`` by text unit, filled on first use while there is room; long units are not kept."""

    def __init__(self, encode: Callable[[str], bytes], room: int = REMEMBERED):
        super().__init__()
        self._encode, self._room = encode, room

    def __missing__(self, unit: str) -> bytes:
        ids = self._encode(unit)
        if len(self) < self._room and len(unit) <= LONGEST:
            self[unit] = ids
        return ids


class SpacedEncoder:
    """Ids for vocabularies whose tokens keep the space before a word.

    ``whole`` encodes any text; ``word`` may encode one word of letters with
    or without the space before it faster, and ``marks`` a run of punctuation.
    """

    def __init__(self, whole: Callable[[str], bytes], word: Callable[[str], bytes] | None = None):
        self._whole, self._word = whole, word or whole
        self._first = Remembered(self._unit, REMEMBERED // 4)
        self._later = Remembered(lambda unit: self._unit(unit, " "))
        self._marks = Remembered(whole, 10_000)

    def _unit(self, unit: str, space: str = "") -> bytes:
        if plain := _PLAIN.fullmatch(unit):
            if plain[2]:
                return (self._later if space else self._first)[plain[1]] + self._marks[plain[2]]
            return self._word(space + unit)
        first, *later = _LINE_BREAK.split(unit)
        if later:
            return self._marks["\n"].join([(self._later if space else self._first)[first], *map(self._first.__getitem__, later)])
        return self._whole(space + unit)

    def __call__(self, text: str) -> bytes:
        if _ODD_SPACE.search(text):
            # Cut only at a space between two characters that are surely no space.
            first, *later = re.split(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])", text)
        else:
            first, *later = text.split(" ")
        return self._first[first] + b"".join(map(self._later.__getitem__, later))


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> SpacedEncoder:
    """Encoder of a byte-level vocabulary file of the tokenizers library; special tokens' names are plain text.

    A worker keeps it, and the words it knows, for its later tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    letters, split = dict(enumerate(byte_letters())), tokenizer.model.tokenize

    def word(text: str) -> bytes:
        return pack_ids([t.id for t in split(byte_level_letters(text, letters))])

    return SpacedEncoder(lambda text: pack_ids(tokenizer.encode(text, add_special_tokens=False).ids), word)


class WordEncoder:
    """Ids for word vocabularies of the tokenizers library that drop white space and case."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._letters = dict(enumerate(byte_letters()))
        self._words = Remembered(self._unit)
        self._marks = Remembered(self._whole, 10_000)

    def _whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _unit(self, unit: str) -> bytes:
        if not (plain := _PLAIN.fullmatch(unit)):
            return self._whole(unit)
        if plain[2]:
            return self._words[plain[1]] + self._marks[plain[2]]
        letters = byte_level_letters(unit.lower(), self._letters)
        return pack_ids([t.id for t in self._tokenizer.model.tokenize(letters)])

    def __call__(self, text: str) -> bytes:
        if re.search(r"[\x1c-\x1f]", text):
            return self._whole(text)
        if not _ODD_CASE.search(text):
            text = text.lower()
        return b"".join(map(self._words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file; a worker keeps it, and the words it knows, for its later tasks."""
    return WordEncoder(path)


def forget_words() -> None:
    """Give back the memory of encoders that earlier tasks left in this worker, over 100 MB each."""
    kept = [encoder for encoder in (byte_level_encoder, word_encoder) if encoder.cache_info().currsize]
    for encoder in kept:
        encoder.cache_clear()
    if kept:
        gc.collect()  # an encoder and its words refer to each other
