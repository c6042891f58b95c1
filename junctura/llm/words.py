"""Word hashes of whole Arrow text columns, computed with numpy on the raw bytes.

A word is a maximal run of bytes outside ASCII white space (0x20 and
0x09-0x0D); A-Z count as a-z.  Null texts hold no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_SLICE_BYTES = 1 << 19
_SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)

_is_space = np.zeros(256, bool)
_is_space[_SPACES] = True
_byte_value = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_value[ord("A") : ord("Z") + 1] = _byte_value[ord("a") : ord("z") + 1]
_byte_value[_SPACES] = 0
# Lead bytes of characters that are certainly no white space.
_is_ink = np.zeros(256, bool)
_is_ink[[*range(0x21, 0x7F), *range(0xC3, 0xE0)]] = True
exact_byte_value = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts (one more entry than texts)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte position of every word; a text's start always ends the word before it."""
    ink = ~_is_space[data]
    begins = ink.copy()
    begins[1:] &= ~ink[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = ink[heads]
    return np.flatnonzero(begins)


def segment_hashes(data: np.ndarray, starts: np.ndarray, byte_value: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment of ``data``; a segment reaches to the next start, the last one to the end.

    Bytes whose value is 0 at the end of a segment do not count.
    """
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _SLICE_BYTES)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = starts[a], starts[b] if b < len(starts) else len(data)
        heads = starts[a:b] - low
        widths = np.diff(np.append(heads, high - low))
        place = np.arange(high - low) - np.repeat(heads, widths)
        hashes[a:b] = np.add.reduceat(byte_value[data[low:high]] * _powers_up_to(int(widths.max()))[place], heads)
    return mix(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each text's first word (one more entry than texts)."""
    starts = word_starts(data, offsets)
    return segment_hashes(data, starts, _byte_value), np.searchsorted(starts, offsets)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``width`` words, and the index of each text's first one.

    A text with fewer words has one shingle made of all its words; a text
    without words has none.
    """
    n = len(hashes)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)
    following = np.append(hashes, np.zeros(width, np.uint64))
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + np.where(left > k, following[k : k + n], np.uint64(0))
    short = np.repeat(counts < width, counts)
    keep = (left >= width) | (short & (left == np.repeat(counts, counts)))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(np.where(counts < width, np.minimum(counts, 1), counts - width + 1))])


def encode_distinct_parts(
    data: np.ndarray, offsets: np.ndarray, encode: Callable[[bytes], np.ndarray], bytes_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many texts end to end, and where each text's ids start.

    A token never reaches over white space that a letter or sign follows,
    so texts are cut there and each distinct part is encoded once.
    ``bytes_of`` holds the number of bytes of every id that ``encode`` gives.
    """
    opens = np.zeros(len(data), bool)
    opens[:-1] = _is_space[data[:-1]] & _is_ink[data[1:]]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    opens[last] = False
    opens[heads] = True
    starts = np.flatnonzero(opens)
    widths = np.diff(np.append(starts, len(data)))
    is_head = np.zeros(len(data), bool)
    is_head[heads] = True
    is_head = is_head[starts]
    _, example, part = np.unique(segment_hashes(data, starts, exact_byte_value)[~is_head], return_index=True, return_inverse=True)
    example = np.flatnonzero(~is_head)[example]
    joined = encode(data[spans(starts[example], widths[example])].tobytes())
    token_ends = np.cumsum(bytes_of[joined])
    part_ends = np.searchsorted(token_ends, np.cumsum(widths[example])) + 1
    alone = [encode(data[a : a + w].tobytes()) for a, w in zip(starts[is_head], widths[is_head])]
    pool = np.concatenate([joined, *alone])
    pool_ends = np.concatenate([part_ends, len(joined) + np.cumsum([len(x) for x in alone], dtype=np.int64)]).astype(np.int64)
    pool_starts = np.concatenate([[0], pool_ends[:-1]]).astype(np.int64)
    which = np.empty(len(starts), np.int64)
    which[~is_head] = part
    which[is_head] = len(example) + np.arange(len(alone))
    counts = (pool_ends - pool_starts)[which]
    ids = pool[spans(pool_starts[which], counts)]
    return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]


def bounded_batches(batches: Iterator[pa.RecordBatch], text: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``text`` column holds at most ``most`` bytes, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        a = 0
        while a < len(batch):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b
