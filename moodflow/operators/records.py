"""Keyed JSON records: encode tweets as topic messages, decode them back, append scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions import json as J


def encode_records(tweets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(key, value): the tweet id as key and the seven-field tweet JSON as value; then the ``keep`` columns."""
    return tweets.select(F.col("id").alias("key"), J.tweet_json().alias("value"), *(keep or []))


def scored_records(scored: DataFrame) -> DataFrame:
    """(key, value) with the score appended to the tweet JSON as a string field ``sentiment``."""
    return scored.select(
        F.col("id").alias("key"),
        J.tweet_json({"sentiment": F.col("sentiment").cast("string")}).alias("value"),
    )


def decode_records(messages: DataFrame, value_col: str = "value", on_malformed: str = "fail") -> DataFrame:
    """JSON values -> tweets. Values of the wrong shape and NULL values are dropped.

    Malformed JSON fails the job unless ``on_malformed='drop'``. Other columns are not kept.
    """
    return J.decode_tweets(messages, value_col, on_malformed)


def decode_outcome(value_col: str = "value"):
    """(tweet struct or NULL, reason or NULL) columns for a JSON value, never failing.

    reason is 'null_value', 'malformed' (does not parse, empty included) or 'wrong_shape'.
    """
    raw = F.col(value_col)
    v = F.try_parse_json(raw)
    t = J.tweet_from_variant(v)
    reason = (
        F.when(raw.isNull(), F.lit("null_value"))
        .when(v.isNull(), F.lit("malformed"))
        .when(t.isNull(), F.lit("wrong_shape"))
    )
    return t, reason


def decode_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Archive lines that do not decode, kept as stored, with reason 'malformed' or 'wrong_shape'."""
    _, reason = decode_outcome(line_col)
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())
