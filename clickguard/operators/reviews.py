"""Review operators: completeness, spam labelling and rule evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.parsing import parse_item_id
from clickguard.functions.text import DEFAULT_RULES, RULE_NAMES, SpamRules, non_blank, spam_reasons, spam_rule_flags


def complete_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose title and text both hold a non-white-space character."""
    return reviews.where(non_blank("review_title") & non_blank("review_text"))


def label_spam(reviews: DataFrame, rules: SpamRules = DEFAULT_RULES) -> DataFrame:
    """Every review plus ``is_spam`` and ``spam_reasons``; no row is dropped."""
    return reviews.withColumn("spam_reasons", spam_reasons(rules)).withColumn(
        "is_spam", F.size("spam_reasons") > 0
    ).select(*reviews.columns, "is_spam", "spam_reasons")


def spam_share_by_item(reviews: DataFrame, rules: SpamRules = DEFAULT_RULES) -> DataFrame:
    """Per parsed item id: ``reviews, spam_reviews, spam_share``."""
    flags = spam_rule_flags(rules)
    any_rule = F.lit(False)
    for f in flags.values():
        any_rule = any_rule | f
    counts = (
        reviews.select(parse_item_id("item_id").alias("item_id"), any_rule.alias("spam"))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("spam").alias("spam_reviews"))
    )
    return counts.where(F.when(F.col("item_id").isNotNull(), F.col("reviews")) > 0).withColumn(
        "spam_share", F.col("spam_reviews") / F.col("reviews")
    )


def spam_rules_vs_labels(reviews: DataFrame, labels: DataFrame, rules: SpamRules = DEFAULT_RULES) -> DataFrame:
    """Agreement of each rule (and of any rule) with moderators' labels.

    Rows: ``rule, flagged, true_positives, labelled_spam, precision, recall``.
    Reviews are cut to labelled records by the join first, then each record's
    copies are reduced to one, so only labelled rows are shuffled.
    """
    flags = spam_rule_flags(rules)
    labelled = reviews.join(labels.select("record_id", F.col("is_spam").alias("label")), "record_id")
    scored = labelled.select("record_id", "label", *[f.alias(n) for n, f in flags.items()]).groupBy("record_id").agg(
        F.first("label").alias("label"), *[F.max(n).alias(n) for n in RULE_NAMES]
    )
    any_rule = F.lit(False)
    for n in RULE_NAMES:
        any_rule = any_rule | F.col(n)
    joined = scored.withColumn("any", any_rule)
    names = list(RULE_NAMES) + ["any"]
    aggs = [F.count_if("label").alias("labelled_spam")]
    for n in names:
        aggs += [F.count_if(n).alias(f"f_{n}"), F.count_if(F.col(n) & F.col("label")).alias(f"tp_{n}")]
    wide = joined.agg(*aggs)
    pairs = ", ".join(f"'{n}', f_{n}, tp_{n}" for n in names)
    long = wide.selectExpr("labelled_spam", f"stack({len(names)}, {pairs}) AS (rule, flagged, true_positives)")
    return long.select(
        "rule",
        F.col("flagged").cast("bigint").alias("flagged"),
        F.col("true_positives").cast("bigint").alias("true_positives"),
        F.col("labelled_spam").cast("bigint").alias("labelled_spam"),
        F.when(F.col("flagged") > 0, F.col("true_positives") / F.col("flagged")).alias("precision"),
        F.when(F.col("labelled_spam") > 0, F.col("true_positives") / F.col("labelled_spam")).alias("recall"),
    )
