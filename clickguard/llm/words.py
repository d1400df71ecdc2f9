"""Words of whole texts as flat NumPy arrays, for functions that run on Arrow batches.

A word is a longest run of bytes other than space and the control characters
tab to carriage return. Those bytes never occur inside a multi-byte UTF-8
character, so texts are cut without being decoded. Every word gets a 64-bit code;
sequences of words get codes made from those of their words. Where punctuation must not
stick to words, texts are cut at all of ASCII but letters and digits (``NO_TERM``) instead.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


class Words(NamedTuple):
    """``code`` and ``row`` of each word; ``first[r]`` is the first word of row ``r``, the last entry their number."""

    code: np.ndarray
    row: np.ndarray
    first: np.ndarray


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that any of them can pick a cell or a place in an order."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row begins; the last entry is their number. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` text bytes, or of one longer text, which bounds memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def _starts(data: np.ndarray, begins: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are inside words, and where words start."""
    inside = ~between[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = begins[:-1][begins[:-1] < len(data)]
    starts[edges] = inside[edges]
    return inside, starts


def count_words(texts: pa.Array, between: np.ndarray = SPACE) -> np.ndarray:
    """The number of words of each text."""
    data, begins = text_bytes(texts)
    return np.diff(np.append(0, np.cumsum(_starts(data, begins, between)[1]))[begins])


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """The words of each text in order; ``lower`` makes A-Z small first, ``between`` marks the bytes that part words."""
    global _powers
    data, begins = text_bytes(texts)
    inside, starts = _starts(data, begins, between)
    start = np.flatnonzero(starts)
    if not len(start):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    if place.max() >= len(_powers):
        _powers = np.cumprod(np.full(2 * int(place.max()) + 2, _STEP))
    value = ((LOWER[data] if lower else data)[start[0] :].astype(np.uint64) + np.uint64(1)) * inside[start[0] :]
    code = mix(np.add.reduceat(value * _powers[place], start - start[0]))
    first = np.searchsorted(start, begins)
    return Words(code, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def runs(words: Words, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all sequences of ``length`` words within one row, and the index of each one's first word.

    Codes under different seeds are independent of each other.
    """
    n = len(words.code) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    base = np.uint64((0xA24BAED4963EE407 + 2 * seed * 0x9FB21C651E98DF25) % 2**64)
    code = np.zeros(n, np.uint64)
    for i in range(length):
        code = code * base + words.code[i : i + n]
    at = np.flatnonzero(words.row[:n] == words.row[length - 1 :])
    return mix(code[at]), at


def shingle_sets(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of every row, ascending within a row, and the number of them per row.

    A row with fewer words than ``length`` has its whole sequence as its only
    shingle; a row without words has none.
    """
    rows = len(words.first) - 1
    code, at = runs(words, length)
    row = words.row[at]
    sizes = np.diff(words.first)
    for n in range(1, length):
        short = np.flatnonzero(sizes == n)
        if len(short):
            whole = np.full(len(short), n, np.uint64)
            for i in range(n):
                whole = mix(whole + words.code[words.first[short] + i])
            code, row = np.append(code, whole), np.append(row, short)
    order = np.lexsort((code, row))
    code, row = code[order], row[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return code[new], np.bincount(row[new], minlength=rows)
