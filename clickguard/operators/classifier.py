"""A spam classifier for reviews, learnt from moderators' labels with Spark ML.

Features are the spam rule flags, simple shape measures of the text (upper-case
share, symbol runs, links, length) and hashed TF-IDF of its words, assembled
into one vector for a logistic regression. Training and scoring are ordinary
distributed Spark ML stages; the fitted pipeline is stored so later reviews can
be scored without refitting.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.text import ascii_letter_counts, count_chars, review_text, spam_rule_flags
from clickguard.operators.dedupe import dedupe_records

HASH_FEATURES = 1 << 14
SHAPE_COLUMNS = [
    "f_link",
    "f_phrase",
    "f_symbols",
    "f_shouting",
    "f_upper_share",
    "f_symbol_chars",
    "f_links",
    "f_log_length",
    "f_exclaims",
]


def with_features(reviews: DataFrame) -> DataFrame:
    """Reviews plus the text column and the numeric shape features."""
    t = review_text()
    letters, upper = ascii_letter_counts(t)
    flags = spam_rule_flags()
    return reviews.select(
        "*",
        t.alias("text"),
        *[flags[n].cast("double").alias(f"f_{n}") for n in ("link", "phrase", "symbols", "shouting")],
        F.when(letters > 0, upper / letters).otherwise(F.lit(0.0)).alias("f_upper_share"),
        count_chars(t, "!$%&*#").cast("double").alias("f_symbol_chars"),
        F.size(F.regexp_extract_all(F.lower(t), F.lit("(https?://|www\\.)"), 0)).cast("double").alias("f_links"),
        F.log1p(F.length(t)).alias("f_log_length"),
        count_chars(t, "!").cast("double").alias("f_exclaims"),
    )


def spam_pipeline(reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    """Tokens, hashed TF-IDF and shape features into a logistic regression (deterministic fit)."""
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    features = VectorAssembler(inputCols=SHAPE_COLUMNS + ["tfidf"], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter, standardization=True
    )
    return Pipeline(stages=[tokens, tf, idf, features, lr])


def training_set(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled reviews, one per record id, with features and a numeric label.

    The join to the labels comes first, so only labelled reviews are shuffled
    to drop their copies.
    """
    labelled = reviews.join(labels.select("record_id", F.col("is_spam").alias("_label")), "record_id")
    one = dedupe_records(labelled)
    return with_features(one).withColumn("label", F.col("_label").cast("double"))


def fit_spam_model(reviews: DataFrame, labels: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit the pipeline on labelled reviews and store it at ``model_path`` when given."""
    model = spam_pipeline().fit(training_set(reviews, labels))
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def load_spam_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_reviews(model: PipelineModel, reviews: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per record id: ``record_id, spam_score, is_spam``."""
    scored = model.transform(with_features(dedupe_records(reviews)))
    p = vector_to_array("probability")[1]
    return scored.select("record_id", p.alias("spam_score"), (p >= F.lit(threshold)).alias("is_spam"))
