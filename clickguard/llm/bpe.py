"""Byte-level BPE: texts to token ids and back, by a transducer that is built while it runs.

The merges of a vocabulary decide which two tokens may stand side by side: those
that merging their joined bytes gives back. A sequence in which every pair may
stand is the one encoding of its bytes. Read byte by byte, that rule is a finite
automaton with several open guesses of where tokens end. ``Transducer`` makes it
deterministic, state by state as inputs call for them, and emits the tokens that
all open guesses share; what is open reaches back a few tokens at most.
"""

import base64
import codecs
import gc
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.words import slices
from clickguard.sources.tables import read_table

# The split pattern that belongs to the published rank files: contractions,
# words, numbers, other signs and white space are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What a worker remembers is dropped beyond these numbers and built again.
MOST_STATES, MOST_PIECES = 250_000, 400_000
STRETCH = 512  # bytes read between two looks at what is certain
NONE = 1 << 40
BYTES = [bytes((i,)) for i in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token a line, its bytes in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Token ids of one piece of text after another."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        begun = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.begun = {x: x for x in begun}  # one object for each, which states share
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.pairs.clear()
        # A state is its open guesses: the last token and the bytes since.
        self.states: list[tuple[tuple[bytes, bytes], ...]] = [((b"", b""),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, bytes]] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [rank(a + b, NONE) for a, b in pairwise(parts)]
        while joined and (lowest := min(joined)) < NONE:
            at = joined.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = rank(parts[at - 1] + parts[at], NONE)
            if at < len(joined):
                joined[at] = rank(parts[at] + parts[at + 1], NONE)
        return parts

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        known = self.pairs.get((before, token))
        if known is None:
            known = self.pairs[before, token] = self._merged(before + token) == ([before, token] if before else [token])
        return known

    def _move(self, state: int, byte: int) -> tuple[int, bytes]:
        """The next state, and the token that ends with this byte if the text does."""
        after, ended, added, begun = [], b"", BYTES[byte], self.begun
        for last, rest in self.states[state]:
            rest = begun.get(rest + added)
            if rest is not None:
                after.append((last, rest))
                if not ended and rest in self.ranks and self._may_follow(last, rest):
                    ended = rest  # bytes have one encoding, so no other guess can end here
        if ended:
            after.append((ended, b""))
        new = tuple(after)
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        move = self.moves[state << 8 | byte] = number, ended
        return move

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.states) > MOST_STATES:
            self._forget()
        state, ids, moves, ends = 0, [], self.moves, []
        for start in range(0, len(piece), STRETCH):
            for byte in piece[start : start + STRETCH]:
                state, ended = moves.get(state << 8 | byte) or self._move(state, byte)
                ends.append(ended)
            # All open guesses go back to one place; the tokens before it are certain.
            here = len(ends)
            whole = start + STRETCH >= len(piece)
            places = {here} if whole else {here - len(rest) for _, rest in self.states[state]}
            while len(places) > 1:
                last = max(places)
                places.remove(last)
                places.add(last - len(ends[last - 1]))
            at, found = places.pop(), []
            certain = at
            while at > 0:
                found.append(self.ranks[ends[at - 1]])
                at -= len(ends[at - 1])
            ids += reversed(found)
            del ends[:certain]
        return tuple(ids)


class Encoder:
    """Ids of whole texts; pieces that were met before are looked up."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.transducer, self.split, self.known = Transducer(ranks), regex.compile(pattern).findall, {}

    def __call__(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.known
        for piece in self.split(text):
            found = known.get(piece)
            if found is None:
                found = self.transducer.encode(piece.encode())
                if len(known) >= MOST_PIECES:
                    known.clear()
                if len(piece) <= 40:
                    known[piece] = found
            ids += found
        return ids


def decode_stream(chunks: Iterable[Iterable[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of ids that arrive in chunks; a character cut by the end of a chunk waits for its other bytes."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(b"".join(map(tokens.__getitem__, chunk)))
    yield machine.decode(b"", final=True)


def _texts(ids: pa.ListArray, tokens: dict[int, bytes]) -> pa.Array:
    """The text of each list of ids; null stays null."""
    found = []
    for x in ids:
        x = x.values.to_numpy(zero_copy_only=False) if x.is_valid else None
        found.append(x if x is None else "".join(decode_stream((x[i : i + 4096].tolist() for i in range(0, len(x), 4096)), tokens)))
    return pa.array(found, pa.string())


class Vocabulary:
    """Ranks to send to all tasks. A worker process keeps the encoder with them: from task to task, and no longer than one of them needs it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.ranks)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], column: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of the whole ``column``; null and empty texts have none.

    No special tokens are looked for. ``decoded`` names a further column for the
    text that the ids give back. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Vocabulary(ranks))  # about a megabyte
    rest = docs.drop(ids, *([decoded] if decoded else []))
    at = rest.columns.index(column)

    def encoded(batches):
        encode = shared.value.encoder
        tokens = {i: t for t, i in shared.value.ranks.items()} if decoded else None
        gc.disable()  # the states hold no cycles, and each collection would walk all of them
        try:
            yield from (encoded_part(part, encode, tokens) for part in slices(batches, column))
        finally:
            gc.enable()

    def encoded_part(part, encode, tokens):
        flat, ends = array("i"), [0]
        for text in part.column(at).to_pylist():
            if text:
                flat.extend(encode(text))
            ends.append(len(flat))
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32) if flat else [], pa.int32()))
        more = {ids: found} | ({decoded: _texts(found, tokens)} if decoded else {})
        return pa.RecordBatch.from_arrays([*part.columns, *more.values()], [*part.schema.names, *more])

    schema = rest.withColumn(ids, F.lit(None).cast("array<int>"))
    schema = schema.withColumn(decoded, F.lit(None).cast("string")).schema if decoded else schema.schema
    return rest.mapInArrow(encoded, schema)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, the text of the token ids in ``ids``; a null list gives null."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    rest = df.drop(text)
    at = rest.columns.index(ids)

    def decoded(batches):
        tokens = {i: t for t, i in shared.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _texts(part.column(at), tokens)], [*part.schema.names, text])

    return rest.mapInArrow(decoded, rest.withColumn(text, F.lit(None).cast("string")).schema)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded text.

    The rank file is taken from the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    both = encode_texts(docs, ranks, decoded="decoded")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
