"""Language identification: known words first, then ever shorter character n-grams.

A word of the training texts is scored by its frequency in each language. A word
that is not known there is scored by its n-grams of the greatest length of which
any is known. A text's language is the one with the greatest sum over its words.

Every text gets one of the learnt languages, however foreign it is. How familiar its words are, compared
with labelled texts, tells whether it is in any of them.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.words import slices
from clickguard.operators.ordering import top_k_per_group
from clickguard.sources.tables import read_table

LETTERS = r"\p{L}[\p{L}\p{M}]*"
LONGEST = 5
TELLING = 4  # characters of the n-grams that tell words of the learnt languages from others
MOST_REMEMBERED = 200_000
LONGEST_REMEMBERED = 64  # letters; longer runs hardly come again
PIECE = 10_000  # words or n-grams looked up at a time, which bounds memory


class LanguageModel(NamedTuple):
    """Languages; and the rows of known words and n-grams in ``logs``, the log frequency in each language less their mean.

    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray

    def backoff(self, word: str) -> np.ndarray:
        """Mean log frequencies of a word's n-grams of the greatest length that has any known one."""
        marked = f"<{word}>"
        for n in range(LONGEST, 0, -1):
            total, seen = np.zeros(len(self.languages)), 0
            for start in range(0, len(marked) - n + 1, PIECE):
                places = range(start, min(start + PIECE, len(marked) - n + 1))
                found = [x for i in places if (x := self.grams.get(marked[i : i + n])) is not None]
                if found:
                    total, seen = total + self.logs[found].sum(0, dtype=np.float64), seen + len(found)
            if seen:
                return (total / seen).astype(np.float32)
        return np.zeros(len(self.languages), np.float32)

    def familiar(self, word: str) -> float:
        """The share of a word's n-grams of ``TELLING`` characters that are known; a shorter word is one of them."""
        marked = f"<{word}>"
        starts = range(max(1, len(marked) - TELLING + 1))
        return sum(marked[i : i + TELLING] in self.grams for i in starts) / len(starts)


def _frequencies(counts: DataFrame, key: str, languages: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """The most frequent keys of every language, up to ``most`` in all, with their centred log frequencies by language.

    Each language has an equal part of them, so that those with few texts don't lose their words to the others.
    """
    counts = counts.groupBy("lang", key).agg(F.sum("n").alias("n"))
    kept = top_k_per_group(counts, "lang", [F.desc("n"), F.col(key)], max(1, most // len(languages))).select(key).distinct()
    table = counts.join(kept, key, "left_semi").groupBy(key).pivot("lang", languages).agg(F.sum("n")).orderBy(key).toArrow()
    seen = np.stack([table.column(1 + i).fill_null(0).to_numpy() for i in range(len(languages))], 1).astype(np.float64)
    logs = np.log((seen + 0.1) / (seen.sum(0) + 0.1 * len(seen) + 1))
    return table.column(0).to_pylist(), (logs - logs.mean(1, keepdims=True)).astype(np.float32)


def fit(labelled: DataFrame, docs_per_language: int = 5_000, known: int = 100_000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either teach nothing.

    At most about ``docs_per_language`` texts of each language are used, picked
    by a hash of the text, and up to ``known`` words and as many n-grams are kept.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1e6, 1e6 * docs_per_language / sizes[lang]))))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0)))
    counts = labelled.where(place < share[F.col("lang")]).select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    marked = counts.select("lang", "n", F.concat(F.lit("<"), "word", F.lit(">")).alias("word"))
    # A lookahead finds n-grams that overlap in one pass, however long the word is.
    grams = [F.regexp_extract_all("word", F.lit(rf"(?=([<>\p{{L}}\p{{M}}]{{{n}}}))"), F.lit(1)) for n in range(1, LONGEST + 1)]
    gram_counts = marked.select("lang", "n", F.explode(F.concat(*grams)).alias("gram"))
    (words, word_logs), (grams, gram_logs) = _frequencies(counts, "word", languages, known), _frequencies(gram_counts, "gram", languages, known)
    counts.unpersist()
    rows = {gram: len(words) + i for i, gram in enumerate(grams)}
    return LanguageModel(languages, {word: i for i, word in enumerate(words)}, rows, np.concatenate([word_logs, gram_logs]))


def identify(docs: DataFrame, model: LanguageModel, few: int = 5) -> DataFrame:
    """Add ``lang_pred``; ``score``, the probability of that language among those learnt; and ``familiar``, all from ``text`` alone.

    ``familiar`` is the mean share of its words that labelled texts know: near 1 is usual, a text far below is in none of the languages. It
    counts ``few`` known words besides, as a few unknown ones prove little. A text that is null or has no letter gets ``und`` and
    twice 0. Equal sums go to the language that comes first by name. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of known words
    rest = docs.drop("lang_pred", "score", "familiar")
    at = rest.columns.index("text")

    def named(batches):
        model = shared.value
        known, words_of = len(model.logs), regex.compile(LETTERS).findall
        logs = np.concatenate([model.logs, np.zeros((MOST_REMEMBERED + PIECE, len(model.languages)), np.float32)])
        shares = np.ones(len(logs))
        rows, used = dict(model.words), 0

        def rows_of(words):
            """The rows of some words in ``logs``, where those of unseen words are filled in turn."""
            nonlocal rows, used
            if used > MOST_REMEMBERED:
                rows, used = dict(model.words), 0
            found = []
            for word in words:
                row = rows.get(word)
                if row is None:
                    row, used = known + used, used + 1
                    logs[row], shares[row] = model.backoff(word), model.familiar(word)
                    if len(word) <= LONGEST_REMEMBERED:
                        rows[word] = row
                found.append(row)
            return found

        def of(text):
            words = words_of(text.lower()) if text else []
            if not words or not model.languages:
                return "und", 0.0, 0.0
            total, familiar = np.zeros(len(model.languages)), 0.0
            for start in range(0, len(words), PIECE):
                found = rows_of(words[start : start + PIECE])
                total += logs[found].sum(0, dtype=np.float64)
                familiar += float(shares[found].sum())
            best = int(total.argmax())
            return model.languages[best], float(1 / np.exp((total - total[best])).sum()), (familiar + few) / (len(words) + few)

        for batch in slices(batches):
            found = [of(text.as_py()) for text in batch.column(at)]
            more = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "lang_pred", "score", "familiar"])

    empty = F.lit(None).cast("double")
    return rest.mapInArrow(named, rest.withColumns({"lang_pred": F.lit(None).cast("string"), "score": empty, "familiar": empty}).schema)


def remainder(doc_id: str | Column, by: int) -> Column:
    """CRC-32 of an id's decimal text, modulo ``by``: folds that any tool can repeat."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % by


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones; the others are marked held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 3) == 1
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text", "familiar")
