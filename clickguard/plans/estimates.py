"""Estimates over the view log and the learnt spam classifier."""

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators import classifier, sketches
from clickguard.session import work_folder
from clickguard.sources.tables import read_table


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Ten most viewed items from one pass of frequent-items sketches."""
    return sketches.approx_top_items(read_table(spark, root, "view_log"), 10)


def approx_distinct_ips_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewing IPs per item, estimated with DataSketches HLL sketches."""
    return sketches.approx_distinct_ips_per_item(read_table(spark, root, "view_log"))


def approx_ip_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail quantiles of views per IP address."""
    return sketches.approx_ip_rate_quantiles(read_table(spark, root, "view_log"))


def train_spam_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the spam classifier on labelled reviews, store it, and score every review record."""
    path = f"{work_folder(spark, 'train_spam_classifier')}/model"
    reviews = read_table(spark, root, "review_log")
    classifier.fit_spam_model(reviews, read_table(spark, root, "review_labels"), path)
    return classifier.score_reviews(classifier.load_spam_model(path), reviews)
