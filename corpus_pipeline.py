"""A training corpus from raw documents, in stages that each read what the one before has written.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
the columns they came with; the last returns their token ids.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import bpe, decontamination, language, near_duplicates, secrets
from clickguard.llm.scratch import Scratch
from clickguard.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled ones teach; fill in missing labels.

    Nearly all words of a text in a learnt language are familiar; of other languages, a third to a half is.
    """
    found = language.identify(docs, language.fit(docs)).where("lang_pred <> 'und' and familiar >= 0.6")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.first_of_groups(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have half of a benchmark item or more, and at least eight words of it, as common phrases are shorter."""
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), fewest=8)
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they give back its text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = bpe.encode_texts(docs.select("doc_id", "text"), ranks, decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", F.size("ids").alias("n_tokens"), "ids", same.alias("decodes_to_text"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", no_benchmark_text),
    ("secrets", no_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is stored in the shared folder and read again."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return scratch.result(STAGES[-1][1](spark, docs, sf_dir))
