"""Removal of passages that an earlier document has too.

First pass: every task sketches the windows of its texts, and the merged count-min
sketch tells which windows may occur more than once; it may overestimate but never
misses one. Second pass: only those windows are grouped, by 96-bit codes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.llm.sketch import Repeated, repeated_codes
from clickguard.llm.words import runs, slices, split_words
from clickguard.sources.tables import read_table


def _first_owners(code: np.ndarray, check: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by window and owner, and whether each entry is the first owner's first of its window."""
    order = np.lexsort((owner, check, code))
    code, check = code[order], check[order]
    first = np.ones(len(order), bool)
    first[1:] = (code[1:] != code[:-1]) | (check[1:] != check[:-1])
    return order, first


def _candidates(repeated: Repeated, length: int, combine: int = 2_000_000):
    """Windows that may be repeated: (code, check, doc_id, gone).

    Within a task, only the first owner of a window is sent; later ones have lost
    it already, and their codes go along in one row for each document, ``gone``. So a
    window that very many documents share costs each task one row.
    """

    def combined(parts):
        code, check, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, first = _first_owners(code, check, owner)
        code, check, owner = code[order], check[order], owner[order]
        lost = owner > owner[np.flatnonzero(first)][np.cumsum(first) - 1]
        gone_owner, gone = owner[lost], code[lost]
        order = np.argsort(gone_owner, kind="stable")
        owners, starts = np.unique(gone_owner[order], return_index=True)
        lists = pa.ListArray.from_arrays(np.append(starts, len(gone)).astype(np.int32), gone[order].view(np.int64))
        n = int(first.sum())
        none = pa.nulls(n, pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict(
            {
                "code": np.append(code[first].view(np.int64), owners),
                "check": pa.concat_arrays([pa.array(check[first]), pa.nulls(len(owners), pa.int32())]),
                "doc_id": np.append(owner[first], owners),
                "gone": pa.concat_arrays([none, lists]),
            }
        )

    def found(batches):
        parts, n = [], 0
        for part in slices(batches):
            words = split_words(part.column("text"))
            code, at = runs(words, length)
            hit = repeated(code)
            code, at = code[hit], at[hit]
            check = runs(words, length, seed=1)[0][hit].astype(np.uint32).view(np.int32)
            owner = part.column("doc_id").to_numpy(zero_copy_only=False)[words.row[at]].astype(np.int64)
            parts.append((code, check, owner))
            n += len(code)
            if n >= combine:
                yield from combined(parts)
                parts, n = [], 0
        if n:
            yield from combined(parts)

    return found


def _without(length: int):
    """Add ``n_words``, ``n_removed`` and ``kept``: the words that no window in ``gone`` covers, joined by a space."""

    def found(batches):
        for part in slices(batches):
            words = split_words(part.column("text"))
            code, at = runs(words, length)
            gone = part.column("gone")
            owner = np.repeat(np.arange(part.num_rows), gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            removed = np.zeros(len(words.code) + 1, np.int64)
            flat = gone.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            for row in np.unique(owner):
                low, high = np.searchsorted(at, words.first[row : row + 2])
                hits = at[low:high][np.isin(code[low:high], flat[owner == row])]
                np.add.at(removed, hits, 1)
                np.add.at(removed, hits + length, -1)
            stays = np.cumsum(removed)[:-1] == 0
            kept, lost = [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                here = stays[words.first[row] : words.first[row + 1]]
                own = (text or "").encode().split()
                kept.append(b" ".join(own if here.all() else [own[i] for i in np.flatnonzero(here)]).decode())
                lost.append(int(len(here) - here.sum()))
            columns = [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(lost, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return found


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs`` (doc_id, text).

    A word goes if it lies in a window of ``length`` words that also starts in a
    document with a smaller doc_id. All windows are judged on the texts as given.
    Null texts count as empty; a document without id neither loses words nor
    takes any from others; rows with the same id don't take from each other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    named = docs.where("doc_id is not null and text is not null")
    letters = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def codes(batches):
        for part in slices(batches):
            yield runs(split_words(part.column("text")), length)[0]

    repeated = repeated_codes(named.select("text"), codes, letters // 6, rows=2)
    found = named.mapInArrow(_candidates(repeated, length), "code bigint, check int, doc_id bigint, gone array<bigint>")
    first = F.min("doc_id").over(Window.partitionBy("code", "check"))
    found = found.withColumn("gone", F.when(first < F.col("doc_id"), F.array("code")).otherwise(F.col("gone")))
    gone = found.where("gone is not null").groupBy("doc_id").agg(F.flatten(F.collect_list("gone")).alias("gone"))
    rows = docs.join(gone, "doc_id", "left").select("doc_id", "text", "gone")
    return rows.mapInArrow(_without(length), "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document before and after repeated passages are removed, and a digest of what stays."""
    found = remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
