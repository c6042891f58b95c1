"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one last token in its encoding.  An
automaton lists the tokens that end at each byte; the last token is the one
that may follow the last token of the prefix before it.  Two tokens may follow
each other when no merge would ever have joined bytes across their border.
Reading last tokens from the end of the word gives its ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from junctura.llm.words import bounded_batches, encode_distinct_parts, text_bytes

# How a byte-level vocabulary splits text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = 1 << 62
_WORDS_KEPT, _PAIRS_KEPT = 1 << 17, 1 << 18
_BITS = 24
_DECODED_AT_ONCE = 1000


def printable_bytes() -> dict[str, str]:
    """The character that stands for each byte in a byte-level vocabulary, mapped to that byte's code point."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class _Known(dict):
    """Results of ``compute``.  When ``most`` are held, those not asked for again until the next ``most`` go."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self._compute, self._most, self._before = compute, most, {}

    def __missing__(self, key):
        found = self._before.get(key)
        if found is None:
            found = self._compute(key)
        if len(self) >= self._most:
            self._before = dict(self)
            self.clear()
        self[key] = found
        return found


class PrefixEncoder:
    """Token ids under a ``tokenizers`` file with a byte-level BPE model.

    Strings of added tokens in a text become their ids.  Files whose added
    tokens take neighbouring white space or need whole words are refused.
    """

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        added = {t["content"]: t["id"] for t in settings.get("added_tokens", [])}
        if any(t[k] for t in settings.get("added_tokens", []) for k in ("lstrip", "rstrip", "single_word")):
            raise ValueError("added tokens with lstrip, rstrip or single_word are not supported")
        byte = printable_bytes()
        vocabulary = {t: i for t, i in settings["model"]["vocab"].items() if t not in added}
        texts = {i: "".join(byte[c] for c in t) for t, i in vocabulary.items()}
        self._rank: dict[int, int] = {}  # of the merge of two tokens, by their ids side by side in one number
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"]):
            self._rank[vocabulary[left] << _BITS | vocabulary[right]] = rank
            self._parts.setdefault(vocabulary[left + right], (rank, vocabulary[left], vocabulary[right]))
        self._left_edge, self._right_edge = _Known(lambda t: self._edge(t, 1), _WORDS_KEPT), _Known(lambda t: self._edge(t, 2), _WORDS_KEPT)
        self._may_follow = _Known(lambda pair: not self._joined(pair >> _BITS, pair & ((1 << _BITS) - 1)), _PAIRS_KEPT)
        self._word_ids = _Known(self._encode_word, _WORDS_KEPT)
        self._tokens = ahocorasick.Automaton()
        formed: dict[int, bool] = {}
        for i in sorted(texts, key=lambda i: len(texts[i])):
            rank, left, right = self._parts.get(i, (0, i, i))
            formed[i] = len(texts[i]) == 1 or (i in self._parts and formed[left] and formed[right] and not self._joined(left, right, rank))
            if formed[i]:
                self._tokens.add_word(texts[i], (i, len(texts[i])))
        self._tokens.make_automaton()
        self._bytes_of = np.zeros(max(texts, default=0) + 1, np.int64)
        for i, text in texts.items():
            self._bytes_of[i] = len(text)
        self._added = added
        self._cut = re.compile("(" + "|".join(re.escape(t) for t in sorted(added, key=len, reverse=True)) + ")") if added else None
        self._words = regex.compile(WORDS)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge (1 left, 2 right) while ``token`` forms, each with the rank that ends it."""
        found = [(token, _NEVER)]
        while token in self._parts:
            until, token = self._parts[token][0], self._parts[token][side]
            found.append((token, until))
        return found

    def _joined(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether a merge of a rank below ``before`` reaches over the border of two neighbours.

        Of equal merges the leftmost comes first: one inside ``left`` beats the
        border, and the border beats one inside ``right``.
        """
        heads, ranks = self._left_edge[right], self._rank
        for tail, tail_until in self._right_edge[left]:
            tail <<= _BITS
            for head, head_until in heads:
                rank = ranks.get(tail | head)
                if rank is not None and rank < before and rank < tail_until and rank <= head_until:
                    return True
        return False

    def _encode_word(self, word: str) -> tuple[int, ...]:
        data = word if word.isascii() else word.encode().decode("latin-1")
        # The last token of every prefix and its width.  Tokens come by where they end, the longest first.
        last, widths, done = [], [], 0
        may_follow = self._may_follow
        for end, (token, width) in self._tokens.iter(data):
            if end == done and (width > end or may_follow[last[end - width] << _BITS | token]):
                last.append(token)
                widths.append(width)
                done += 1
        ids, end = [], len(data) - 1
        while end >= 0:
            ids.append(last[end])
            end -= widths[end]
        ids.reverse()
        return tuple(ids)

    def _encode_words(self, text: str) -> Iterator[int]:
        return chain.from_iterable(map(self._word_ids.__getitem__, self._words.findall(text)))

    def encode(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(self._cut.split(text) if self._cut else [text]):
            if i % 2:
                ids.append(self._added[part])
            else:
                ids.extend(self._encode_words(part))
        return ids

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """The ids of every text of a string column; what stands in several places is encoded once."""
        data, offsets = text_bytes(texts)
        ids, first = encode_distinct_parts(
            data, offsets, lambda part: np.fromiter(self._encode_words(part.decode()), np.int32), self._bytes_of
        )
        if self._cut and self._cut.search(data.tobytes().decode()):
            each = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
            own = [np.array(self.encode(t), np.int32) if self._cut.search(t) else ids[a:b] for t, a, b in zip(each, first[:-1], first[1:])]
            ids, first = np.concatenate(own), np.cumsum([0, *map(len, own)])
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=2)
def token_bytes(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes that each id of a vocabulary file stands for."""
    settings, byte = json.loads(tokenizer_json), printable_bytes()
    added = {t["id"]: t["content"].encode() for t in settings.get("added_tokens", [])}
    return {i: "".join(byte.get(c, "") for c in t).encode("latin-1") for t, i in settings["model"]["vocab"].items()} | added


def decode(ids: list[int], known: dict[int, bytes]) -> str:
    """The text of ``ids``; bytes that form no character become U+FFFD."""
    return b"".join(map(known.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PrefixEncoder:
    """The encoder of a vocabulary file, built once per Python worker."""
    return PrefixEncoder(tokenizer_json)


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, without added begin or end tokens.

    Null and empty texts have no ids.  Repeated rows and ids each give a row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(shared.value)
        for batch in bounded_batches(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), known.encode_column(batch.column(1))], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``text``, the decoded ``ids``, to the rows of ``encode_documents``."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(shared.value)
        for batch in batches:
            for a in range(0, len(batch), _DECODED_AT_ONCE):
                part = batch.slice(a, _DECODED_AT_ONCE)
                texts = [decode(np.asarray(ids.values).tolist(), known) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(read, f"doc_id {kind}, ids array<int>, text string")
