"""Operators over the decoded archive, where a tweet id may occur in several rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.lexicon import MATCHED, Lexicon, sentiment_of
from moodflow.schemas import TWEET_COLUMNS


def latest_by_id(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per id: the seven tweet columns of the row greatest in ``order_cols``.

    ``max_by`` aggregates with a map-side partial step, so an id repeated many times costs one
    partial row per task, not one task holding all its rows.
    """
    tweet = F.struct(*[F.col(c) for c in TWEET_COLUMNS])
    order = F.struct(*[F.col(c) for c in order_cols])
    return rows.groupBy("id").agg(F.max_by(tweet, order).alias("_t")).select("_t.*")


def latest_deliveries(tweets: DataFrame, time_col: str = "received_at") -> DataFrame:
    """One tweet per id from a feed with re-deliveries: the latest delivery; ties are broken by the
    greatest text, retweet, countryCode, stateCode, city and hashtags in turn (NULL lowest).
    Partial-aggregated, so a much re-delivered id is no hot spot."""
    return latest_by_id(tweets, [time_col, "text", "retweet", "countryCode", "stateCode", "city", "hashtags"])


def archive_latest_tweets(decoded_lines: DataFrame) -> DataFrame:
    """The latest saved version of each tweet id: latest batch_time, then greatest line."""
    return latest_by_id(decoded_lines, ["batch_time", "line"])


def repeated_ids(tweets: DataFrame) -> DataFrame:
    """(id, n_rows, n_versions) for ids in more than one row; versions compare all seven columns."""
    versions = tweets.groupBy(*TWEET_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


def mode_mismatch(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(id, n_rows, min_lookup, max_lookup, join_sentiment) for ids where the two modes disagree.

    Join mode's per-id total equals the sum of the rows' lookup scores, and join mode keeps an id
    exactly when one of its rows has a lexicon word, so one aggregation per id answers both.
    """
    m = F.col(MATCHED)
    per_row = lexicon.with_matches(tweets).select("id", sentiment_of(m).alias("s"), (F.size(m) > 0).alias("hit"))
    per_id = per_row.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("s").alias("min_lookup"),
        F.max("s").alias("max_lookup"),
        F.sum("s").cast("bigint").alias("_total"),
        F.max(F.col("hit").cast("int")).alias("_hit"),
    )
    join_sentiment = F.when(F.col("_hit") == 1, F.col("_total"))
    return per_id.select("id", "n_rows", "min_lookup", "max_lookup", join_sentiment.alias("join_sentiment")).filter(
        F.col("join_sentiment").isNull()
        | (F.col("join_sentiment") != F.col("min_lookup"))
        | (F.col("join_sentiment") != F.col("max_lookup"))
    )
