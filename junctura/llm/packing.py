"""Packing tokenised documents into fixed-length sequences, shortest pack first over the length histogram.

Documents are cut into pieces of the sequence length and one rest.  Only the
histogram of piece lengths, one entry per length, reaches Spark's driver: it
places lengths longest first into the packs with the most room and counts how
often each packing pattern occurs.  Patterns are then joined back to the
pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.llm.words import bounded_batches, encode_distinct_parts, text_bytes
from junctura.operators.ordering import running_total
from junctura.runtime import materialize

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level BPE vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids under a byte-level BPE ``tokenizers`` file.

    A special token's name in a text gives that token's id.  The file's ids are merge ranks, so its vocabulary is handed to tiktoken,
    which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        symbols = _byte_symbols()
        model = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(symbols[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = [name.encode() for name in special]
        self._bytes_of = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._bytes_of[i] = len(token)

    def encode(self, text: bytes) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text.decode()), np.int32)

    def encode_special(self, text: bytes) -> np.ndarray | None:
        """Ids of a text that names special tokens, None for any other."""
        if any(name in text for name in self._special):
            return np.array(self._encoding.encode(text.decode(), allowed_special="all"), np.int32)
        return None

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many texts end to end, and where each text's ids start."""
        return encode_distinct_parts(data, offsets, self.encode, self._bytes_of)


def cut_documents(
    documents: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, keep_ids: bool = False
) -> DataFrame:
    """Tokenise whole texts, close each with ``end_token`` and cut them every ``size`` ids.

    Returns per piece doc_id, start, length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit numbers), doc_tokens and, with ``keep_ids``, the ids.
    A null or empty text is the end token alone; every row of a repeated
    doc_id is a document of its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    fields = "start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in bounded_batches(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            ids, first = encoder.encode_texts(data, offsets)
            rows = []
            for i in range(len(batch)):
                own = encoder.encode_special(data[offsets[i] : offsets[i + 1]].tobytes())
                own = np.append(ids[first[i] : first[i + 1]] if own is None else own, np.int32(end_token))
                for k in range(0, len(own), size):
                    piece = own[k : k + size]
                    crc = zlib.crc32(piece.astype("<u4").tobytes())
                    rows.append((i, k, len(piece), crc, len(own), *([piece] if keep_ids else [])))
            row, *columns = zip(*rows)
            arrays = [pa.array(c, pa.int64()) for c in columns[:4]]
            if keep_ids:
                arrays.append(pa.array(columns[4], pa.list_(pa.int32())))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *arrays], names)

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {fields}")


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in order, number of packs) for pieces of the given length counts.

    Lengths are placed longest first, always into the packs with the most
    room.  At most one pattern per length exists at any time.
    """
    by_room: dict[int, list[list]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:
                by_room[size - length].append([(length,), left])
                break
            pattern, packs = by_room[room].pop()
            placed = min(packs, left)
            if packs > placed:
                by_room[room].append([pattern, packs - placed])
            by_room[room - length].append([(*pattern, length), placed])
            left -= placed
    return [(pattern, n) for room in sorted(by_room) for pattern, n in by_room[room]]


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (``doc_id``, ``start``, ``length`` up to ``size``) a ``sequence_id`` and its ``offset`` there.

    Keeps all columns.  Pieces fill each sequence from 0 without gaps.
    """
    pieces = materialize(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    slots, taken, sequence = [], defaultdict(int), 0
    for pattern, packs in pack_lengths(counts, size):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + packs, sequence - taken[length], offset))
            taken[length] += packs
            offset += length
        sequence += packs
    slots = pieces.sparkSession.createDataFrame(slots, "length long, low long, high long, shift long, offset long")
    spot = F.xxhash64("doc_id", "start")
    ranked = pieces.withColumns(
        {"_part": F.pmod(spot, F.lit(256)), "_bit": F.pmod(F.shiftright(spot, 8), F.lit(256)), "_one": F.lit(1)}
    )
    ranked = running_total(ranked, ["length"], ("_part", "_bit"), ["doc_id", "start"], "_one", "_rank")
    placed = ranked.join(F.broadcast(slots), "length").filter("_rank >= low and _rank < high")
    return placed.select(*pieces.columns, (F.col("_rank") + F.col("shift")).alias("sequence_id"), "offset")
