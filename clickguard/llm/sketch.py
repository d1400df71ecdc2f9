"""Count-min sketch of 64-bit codes with counters that stop at two, built by many tasks and merged.

It answers "may this code occur more than once?". The answer is never a wrong
no; a wrong yes comes from codes that share their cells.
"""

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from clickguard.llm.words import mix

# The merged sketch is sent to all tasks, so its size has a bound: 2^30 bits are
# 128 MB a row. Beyond it more codes get a wrong yes, which costs time, not results.
MOST_CELLS = 1 << 30
_SHARD = 1 << 23


def cells_of(codes: np.ndarray, row: int, cells: int) -> np.ndarray:
    """The cell of each code in one row of a sketch."""
    codes = mix(codes + np.uint64(row)) if row else codes
    return ((codes >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)


def _packed(ascending: np.ndarray) -> bytes:
    """Gaps between ascending numbers, compressed byte plane by byte plane."""
    gaps = np.diff(ascending, prepend=0).astype("<u4")
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel(), dtype=np.int64)


class Repeated:
    """Which codes of a merged sketch may occur more than once. ``bits`` is a broadcast variable."""

    def __init__(self, bits, rows: int, cells: int):
        self.bits, self.rows, self.cells = bits, rows, cells

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        found = np.ones(len(codes), bool)
        for row in range(self.rows):
            cell = cells_of(codes, row, self.cells)
            found &= (self.bits.value[row][cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return found

    def free(self) -> None:
        """Drop the sketch everywhere, once what was made with it is stored."""
        self.bits.destroy()
        self.bits = None


def repeated_codes(
    df: DataFrame, codes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], expected: int, rows: int = 1
) -> Repeated:
    """Sketch all codes that ``codes`` makes from the batches of ``df``.

    ``expected`` is about how many there are; a row gets three cells for each.
    A task sends the cells it has seen, each at most twice, as compressed gaps of
    little more than a byte, so the shuffle grows with the input alone.
    """
    cells = int(min(max(3 * expected, 1 << 16), MOST_CELLS))
    shards = -(-cells // _SHARD)

    def seen(batches):
        def flush(parts):
            all_codes = np.concatenate(parts)
            for row in range(rows):
                cell = np.sort(cells_of(all_codes, row, cells))
                cell = cell[np.append([True, True], cell[2:] != cell[:-2])[: len(cell)]].astype(np.int64)
                cuts = np.searchsorted(cell, np.arange(shards + 1) * _SHARD)
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(full + row * shards, pa.int32()),
                        "n": pa.array(np.diff(cuts)[full], pa.int32()),
                        "cells": pa.array([_packed(cell[cuts[i] : cuts[i + 1]] - i * _SHARD) for i in full], pa.binary()),
                    }
                )

        parts, n = [], 0
        for part in codes(batches):
            parts.append(part)
            n += len(part)
            if n >= 4_000_000:
                yield from flush(parts)
                parts, n = [], 0
        if n:
            yield from flush(parts)

    def merged(shard: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(_SHARD, bool), np.zeros(_SHARD, bool)
        for data, n in zip(shard["cells"], shard["n"], strict=True):
            cell = _unpacked(data, n)
            twice[cell[once[cell]]] = True
            twice[cell[1:][cell[1:] == cell[:-1]]] = True
            once[cell] = True
        return pd.DataFrame({"shard": shard["shard"][:1], "bits": [np.packbits(twice, bitorder="little").tobytes()]})

    parts = df.mapInArrow(seen, "shard int, n int, cells binary")
    bits = np.zeros((rows, shards * _SHARD // 8), np.uint8)
    for part in parts.groupBy("shard").applyInPandas(merged, "shard int, bits binary").collect():
        row, shard = divmod(part["shard"], shards)
        bits[row, shard * _SHARD // 8 : (shard + 1) * _SHARD // 8] = np.frombuffer(part["bits"], np.uint8)
    sc = df.sparkSession.sparkContext
    del parts
    gc.collect()
    sc._jvm.System.gc()  # Spark deletes shuffle files once their plan is collected; the sketch's are not needed any more
    return Repeated(sc.broadcast(bits), rows, cells)
