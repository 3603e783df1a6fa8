"""Byte-pair encoding and decoding by dynamic programming over text prefixes.

A text is cut by the tokenizer's split pattern. Within a piece, every prefix has exactly one
possible last token: the one among the vocabulary entries ending there that may stand after the
last token of the prefix before it. An automaton over the vocabulary lists the entries that end
at each byte, a test of two neighbouring tokens settles which one it is, and following the stored
tokens from the end gives the ids. No merge loop runs.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Beyond these characters libraries know different versions of Unicode; such texts are split by the tokenizer's own splitter.
LATE_UNICODE = re.compile("[^\0-ԯ]")
#: A space inside a run of white space. Without one, the split pattern never joins what stands on the two sides of a space.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
SLICE_ROWS = 500
REMEMBERED_TEXTS = 150_000
REMEMBERED_PAIRS = 250_000
LITTLE = sys.byteorder == "little" and array("I").itemsize == 4
NEVER = 1 << 40


def byte_letters() -> dict[int, str]:
    """The vocabulary's letter for each byte: printable Latin-1 as itself, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Recent(dict):
    """Results of ``compute`` for texts seen lately: a full dictionary becomes the old one, and hits in that move over."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute
        self.old: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        value = self.old.get(text)
        if value is None:
            value = self.compute(text)
        if len(text) <= 48:
            if len(self) >= REMEMBERED_TEXTS:
                self.old = dict(self)
                self.clear()
            self[text] = value
        return value


class PrefixEncoder:
    """Encodes and decodes texts with one vocabulary; ids are packed little-endian 32-bit integers."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        pre = spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normalizer or a prefix space are supported")
        self.splitter = Tokenizer.from_str(vocabulary).pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        letters = byte_letters()
        self.letter_table = {b: c for b, c in letters.items()}
        to_byte = {c: b for b, c in letters.items()}
        ids = model["vocab"]
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for text, i in ids.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in text) if all(c in to_byte for c in text) else text.encode()
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
        self._learn_merges([m.split(" ") if isinstance(m, str) else m for m in model["merges"]], ids)
        self.automaton = ahocorasick.Automaton()
        for text, i in ids.items():
            if self._stands_alone(i):
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.known_fits: dict[int, bool] = {}
        self.pieces = Recent(self._encode_piece)
        self.spaced = Recent(self._encode_spaced)

    def _learn_merges(self, merges: list[list[str]], ids: dict[str, int]) -> None:
        """For each token its ends as merging goes on: (part, rank of the merge that absorbs it), smallest first."""
        self.rank = {}
        self.parts = {}
        self.last_parts = [[(i, NEVER)] for i in range(len(self.token_bytes))]
        self.first_parts = [[(i, NEVER)] for i in range(len(self.token_bytes))]
        for rank, (a, b) in enumerate(merges):
            left, right, whole = ids[a], ids[b], ids[a + b]
            self.rank[left, right] = rank
            if whole in self.parts:
                continue
            self.parts[whole] = (left, right, rank)
            self.last_parts[whole] = [*self.last_parts[right][:-1], (right, rank), (whole, NEVER)]
            self.first_parts[whole] = [*self.first_parts[left][:-1], (left, rank), (whole, NEVER)]

    def _stands_alone(self, token: int) -> bool:
        """Whether merging the token's own bytes ends in this one token."""
        if token not in self.parts:
            return len(self.token_bytes[token]) == 1
        left, right, rank = self.parts[token]
        return self._stands_alone(left) and self._stands_alone(right) and self._fits(left, right, rank)

    def _fits(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether merging keeps a border between two tokens (before merge number ``until``).

        The parts that touch the border are followed in the order of their merges; a merge across
        it happens if its rank comes before both parts are absorbed on their own sides. Equal
        ranks merge from the left.
        """
        before, after = self.last_parts[left], self.first_parts[right]
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = before[i], after[j]
            across = self.rank.get((a, b), NEVER)
            if across < until and across < a_end and across <= b_end:
                return False
            if a_end == b_end == NEVER:
                return True
            if a_end <= b_end:
                i += 1
            else:
                j += 1

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one split piece: the last token of each prefix, then back from the end."""
        word = "".join([self.letter_table[b] for b in piece.encode()])
        last = [-1] * (len(word) + 1)
        back = [0] * (len(word) + 1)
        known = self.known_fits
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | token
                fits = known.get(pair)
                if fits is None:
                    fits = self._remember_fit(pair, before, token)
                if not fits:
                    continue
            last[end], back[end] = token, start
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = back[at]
        ids.reverse()
        return array("I", ids).tobytes() if LITTLE else np.array(ids, "<u4").tobytes()

    def _encode_spaced(self, chunk: str) -> bytes:
        """Encode a space and the text up to the next one."""
        if chunk.isalpha():
            return self._encode_piece(" " + chunk)
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(" " + chunk)))

    def _remember_fit(self, pair: int, left: int, right: int) -> bool:
        if len(self.known_fits) >= REMEMBERED_PAIRS:
            self.known_fits.clear()
        fits = self.known_fits[pair] = self._fits(left, right)
        return fits

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, packed as little-endian 32-bit integers."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        parts = self.special_pattern.split(text)
        return b"".join(np.array([self.special[p]], "<u4").tobytes() if i % 2 else self._encode_plain(p)
                        for i, p in enumerate(parts))

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii() and LATE_UNICODE.search(text):
            return b"".join([self.pieces[text[a:b]] for _, (a, b) in self.splitter.pre_tokenize_str(text)])
        if INNER_SPACE.search(text):
            return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))
        first, *rest = text.split(" ")
        return b"".join([*map(self.pieces.__getitem__, SPLIT.findall(first)), *map(self.spaced.__getitem__, rest)])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, numbers)).decode("utf-8", "replace")


_encoders: dict[str, PrefixEncoder] = {}


def encoder_for(vocabulary: str) -> PrefixEncoder:
    """The encoder of a vocabulary file's text; one per Python process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = PrefixEncoder(vocabulary)
    return _encoders[key]


def encode_column(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  with_ids: bool = True) -> DataFrame:
    """Encode ``text`` of every row and decode it again.

    Returns the ``keep`` columns with ``n_tokens``, ``ids_sha256`` (digest of the ids as
    little-endian 32-bit integers), ``decoded_sha256`` (digest of the decoded text) and, with
    ``with_ids``, ``token_ids`` as an array. A null text encodes as an empty one; repeated rows
    stay; an empty table gives an empty table. ``vocabulary`` is the text of a tokenizer's JSON file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            counts, id_digests, text_digests, packed = [], [], [], []
            for value in batch.column(batch.num_columns - 1):
                ids = encoder.encode(value.as_py() or "")
                counts.append(len(ids) // 4)
                id_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                if with_ids:
                    packed.append(ids)
            columns = [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                       pa.array(text_digests, pa.string())]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                flat = np.frombuffer(b"".join(packed), "<u4").astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]),
                        "n_tokens long, ids_sha256 string, decoded_sha256 string",
                        *(["token_ids array<int>"] if with_ids else [])])
    names = [*keep, "n_tokens", "ids_sha256", "decoded_sha256", *(["token_ids"] if with_ids else [])]
    return rows.mapInArrow(encode, schema)

