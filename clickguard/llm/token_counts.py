"""Token counts that follow edits: only what an edit touches is encoded again.

A text is split into pre-tokens, which are encoded independently. Each document keeps a segment tree over short
stretches of them, with the characters and tokens of each stretch at the leaves and sums above.
An edit is found by descending the tree, splitting starts again a little before it and
ends as soon as it meets an old boundary; then the sums above are updated.
"""

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.bpe import PATTERN
from clickguard.llm.words import slices

LEAF = 16  # pre-tokens in a leaf
# A split looks at most two characters past the end of a pre-token, so those that end earlier than that before an edit stay.
CONTEXT = 2
TREE = "struct<chars: array<int>, tokens: array<int>>"
MOST_REMEMBERED = 500_000


class Counter:
    """Tokens of pre-tokens, remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode, self.known, self.split = encoding.encode_ordinary, {}, regex.compile(PATTERN)

    def __call__(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            n = len(self.encode(piece))
            if len(self.known) >= MOST_REMEMBERED:
                self.known.clear()
            if len(piece) <= 40:
                self.known[piece] = n
        return n


class CountTree:
    """``chars`` and ``tokens`` are binary trees in arrays: node i has the sum of nodes 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count: Counter) -> "CountTree":
        pieces = count.split.findall(text)
        leaves = [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)]
        tree = cls([], [])
        tree._build([(sum(map(len, leaf)), sum(map(count, leaf))) for leaf in leaves])
        return tree

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        """Make the tree anew from the characters and tokens of its leaves."""
        width = 1 << max(0, len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * width), [0] * (2 * width)
        for i, (chars, tokens) in enumerate(leaves, width):
            self.chars[i], self.tokens[i] = chars, tokens
        for i in range(width - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins; past the end, the last leaf."""
        node, begin = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if place >= begin + self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node, begin

    def edit(self, text: str, start: int, length: int, replacement: str, count: Counter) -> tuple[str, int]:
        """Replace ``length`` characters from ``start``; return the new text and how many characters were encoded.

        What is encoded is cut into leaves of the usual size. If there are more of them than before, the tree grows.
        """
        start = min(max(start, 0), len(text))
        length = min(max(length, 0), len(text) - start)
        new = text[:start] + replacement + text[start + length :]
        leaf, begin = self.leaf_at(max(0, start - CONTEXT))
        last, old_end = leaf, begin + self.chars[leaf]  # old text before old_end is covered by the leaves up to last
        grown, edited_to, at, made = len(new) - len(text), start + len(replacement), begin, []
        for i, piece in enumerate(count.split.finditer(new, begin)):
            at = piece.end()
            chars, tokens = made.pop() if i % LEAF else (0, 0)
            made.append((chars + len(piece[0]), tokens + count(piece[0])))
            while old_end + grown < at and last + 1 < len(self.chars):
                last += 1
                old_end += self.chars[last]
            if at >= edited_to and old_end >= start + length and at == old_end + grown:
                break
        else:
            last = len(self.chars) - 1
        if len(made) > last + 1 - leaf:
            width = len(self.chars) // 2
            old = list(zip(self.chars, self.tokens))
            self._build([x for x in [*old[width:leaf], *made, *old[last + 1 :]] if x[0]])
            return new, at - begin
        for i in range(leaf, last + 1):
            self.chars[i], self.tokens[i] = made[i - leaf] if i - leaf < len(made) else (0, 0)
        low, high = leaf // 2, last // 2
        while low:
            for i in range(low, high + 1):
                self._add_up(i)
            low, high = low // 2, high // 2
        return new, at - begin


def _mapped(docs: DataFrame, ranks: dict[bytes, int], change, columns: dict[str, str]) -> DataFrame:
    """Replace or add ``columns`` by what ``change`` makes of each row and a counter."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = docs.columns
    schema = docs.drop(*columns).withColumns({c: F.lit(None).cast(t) for c, t in columns.items()}).schema

    def found(batches):
        count = Counter(shared.value)
        for part in slices(batches):
            used = {c: part.column(c).to_pylist() for c in names if c in ("text", "tree", "edits")}
            made = [change(dict(zip(used, row, strict=True)), count) for row in zip(*used.values(), strict=True)]
            rest = [c for c in names if c not in columns]
            arrays = [pa.array([m[c] for m in made], kind) for c, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), *arrays], [*rest, *columns])

    types = {"string": pa.string(), "bigint": pa.int64(), TREE: pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})}
    kinds = {c: types[t] for c, t in columns.items()}
    return docs.mapInArrow(found, schema)


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``n_tokens`` and ``tree``, which later edits need, for each ``text``; null counts as empty."""

    def counted(row, count):
        tree = CountTree.of(row["text"] or "", count)
        return {"n_tokens": tree.tokens[1], "tree": {"chars": tree.chars, "tokens": tree.tokens}}

    return _mapped(docs, ranks, counted, {"n_tokens": "bigint", "tree": TREE})


def apply_edits(counted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply ``edits`` to ``text`` in order, and update ``tree`` and ``n_tokens``; add ``n_encoded``.

    ``edits`` is an array of structs (start, length, replacement) in characters of the text as the edit before
    left it. Places outside the text are moved to its ends; null and empty arrays change nothing.
    ``n_encoded`` is the number of characters that were split and encoded again.
    """

    def edited(row, count):
        text, tree, encoded = row["text"] or "", CountTree(row["tree"]["chars"], row["tree"]["tokens"]), 0
        for edit in row["edits"] or []:
            text, n = tree.edit(text, edit["start"], edit["length"], edit["replacement"] or "", count)
            encoded += n
        return {"text": text, "n_tokens": tree.tokens[1], "tree": {"chars": tree.chars, "tokens": tree.tokens}, "n_encoded": encoded}

    return _mapped(counted, ranks, edited, {"text": "string", "n_tokens": "bigint", "tree": TREE, "n_encoded": "bigint"})
