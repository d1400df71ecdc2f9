"""Streaming jobs over landed views and reviews."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard import schemas
from clickguard.functions.time import bucket_start
from clickguard.operators import filtering, parse, reports, reviewers, reviews
from clickguard.sinks.blocklist import upsert_blocklist
from clickguard.streaming.sinks import batch_folder, read_latest, start_batches, start_update_log, write_batch


def stream_suspicious_ips(
    views: DataFrame,
    store: str,
    flagged: str,
    checkpoint: str,
    threshold: int = 5,
    lateness: str = "25 hours 1 second",
    trigger: dict | None = None,
    seconds: int = 1,
) -> StreamingQuery:
    """Keep the blocklist current: count views per IP and ``seconds``-wide bucket as they arrive and store bursts.

    The watermark trails the newest event time by ``lateness``; rows at it or behind it
    are left uncounted, so the default counts views exactly 25 hours behind, and their state is dropped, so state stays bounded to
    one row per active IP and second within the allowance. In update mode a
    burst is flagged in the micro-batch that completes it; the upsert is
    idempotent, so repeated flags and replayed batches store nothing twice.
    """
    p = parse.parse_views(views).where(F.col("ip").isNotNull() & F.col("epoch_s").isNotNull())
    counts = (
        p.select("ip", F.timestamp_seconds(bucket_start("epoch_s", seconds)).alias("event_ts"))
        .withWatermark("event_ts", lateness)
        .groupBy("ip", "event_ts")
        .agg(F.count(F.lit(1)).alias("amount"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is computed once, into its folder of hits; the upsert
        # reads that folder rather than running the stateful plan again.
        hits = batch.where(F.col("amount") > threshold).select("ip").distinct()
        write_batch(hits, flagged, batch_id)
        upsert_blocklist(batch.sparkSession, batch.sparkSession.read.parquet(batch_folder(flagged, batch_id)), store)

    return start_batches(counts, handle, checkpoint, trigger, output_mode="update")


def stream_filter_events(
    events: DataFrame,
    blocklist: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Filter each micro-batch against the blocklist as it stands when the batch runs.

    ``blocklist`` is called once per micro-batch, so addresses stored by the
    detection stream take effect from the next batch. Output goes to one JSON
    folder per batch, replaced on replay.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = filtering.filter_blocked(batch, blocklist())
        write_batch(kept, out, batch_id, "json", {"timestampFormat": schemas.JSON_TIMESTAMP_FORMAT})

    return start_batches(events, handle, checkpoint, trigger)


def stream_device_counts(views: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running views per device type, exactly as written; changed counts logged each micro-batch."""
    counts = views.groupBy("device_type").agg(F.count(F.lit(1)).alias("views"))
    return start_update_log(counts, out, checkpoint, trigger)


def stream_item_view_counts(views: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Views per item and UTC event hour; late rows update their hour (no row is dropped).

    The hour start comes from integer epoch seconds, so it is a UTC clock hour
    whatever the session zone. Unparsable items and times form groups that are
    dropped above the aggregate, so each field is parsed once per row.
    """
    p = parse.parse_views(views)
    hour = F.timestamp_seconds(bucket_start("epoch_s", 3600)).alias("window_start")
    counts = p.groupBy("item_id", hour).agg(F.count(F.lit(1)).alias("views"))
    known = F.when(F.col("item_id").isNotNull() & F.col("window_start").isNotNull(), F.col("views")) > 0
    return start_update_log(counts.where(known), out, checkpoint, trigger)


def stream_average_ratings(
    review_stream: DataFrame, blocklist: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running ``n_reviews`` and ``avg_stars`` per item from rated reviews of unblocked addresses.

    The blocklist is a static table joined to the stream. Each micro-batch
    logs the items whose rating changed, with their new count and average.
    """
    kept = filtering.filter_blocked(review_stream, blocklist)
    sums = (
        reports.rated_reviews(kept)
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").cast("bigint").alias("star_sum"))
        .select("item_id", "n_reviews", (F.col("star_sum").cast("double") / F.col("n_reviews")).alias("avg_stars"))
    )
    return start_update_log(sums, out, checkpoint, trigger)


def read_average_ratings(latest: DataFrame) -> DataFrame:
    """The current ratings from the latest logged row of each item."""
    return latest.select("item_id", "n_reviews", "avg_stars")


def stream_spam_labels(review_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Label each arriving review and append it to a Parquet file sink."""
    return (
        reviews.label_spam(review_stream)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_dedupe(
    events: DataFrame,
    out: str,
    checkpoint: str,
    key: str = "record_id",
    trigger: dict | None = None,
    retry_horizon: str | None = None,
) -> StreamingQuery:
    """Pass each record id on once.

    By default an id is remembered however long ago it was first seen, so the
    state holds every key; at scale it belongs in the RocksDB state store,
    whose state lives on disk. With ``retry_horizon`` (for example
    ``"2 days"``) ids are remembered only that long past the newest arrival,
    which bounds the state when retries are known to come sooner.
    """
    if retry_horizon:
        deduped = events.withWatermark("arrival_ts", retry_horizon).dropDuplicatesWithinWatermark([key])
    else:
        deduped = events.dropDuplicates([key])
    return (
        deduped
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_viewed_reviews(
    review_stream: DataFrame, view_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Follow both logs to tell which reviews come from addresses that had viewed the item; read with :func:`read_viewed_reviews`.

    One query logs the seconds in which an address viewed or reviewed an item, the other passes each review on once. A view
    may arrive days after the review that it belongs to and still counts, so there is no watermark: the state
    grows with the logs, by at most two rows per view and one per review.
    """
    parsed = parse.parse_reviews(review_stream)
    seconds = reviewers.activity(parsed, parse.parse_views(view_stream))
    once = parsed.select("record_id", "arrival_ts", *reviewers.PAIR, "epoch_s")
    return [
        start_update_log(seconds, f"{out}/seconds", f"{checkpoint}/seconds", trigger),
        stream_dedupe(once, f"{out}/reviews", f"{checkpoint}/reviews", trigger=trigger),
    ]


def read_viewed_reviews(spark: SparkSession, out: str) -> DataFrame:
    """The reviews that have arrived, judged by the views that have."""
    seconds = read_latest(spark, f"{out}/seconds", [*reviewers.PAIR, "epoch_s"])
    return reviewers.mark_viewed(spark.read.parquet(f"{out}/reviews"), seconds)
