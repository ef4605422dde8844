"""The batch sentiment report: archive -> (optional indexing) -> five ranked sections."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.lexicon import MATCHED, Lexicon, passion_of, sentiment_of
from moodflow.operators import aggregates as A
from moodflow.operators import rankings as R
from moodflow.schemas import TWEET_COLUMNS
from moodflow.sources.index import IndexStore
from moodflow.sources.storage import materialize

SECTIONS = ["most_passionate", "most_positive", "most_negative", "states_by_passion", "states_by_sentiment"]


# The tweet columns the five sections read; only these are materialised with the scores.
REPORT_COLUMNS = ["id", "stateCode"]


def score_once(tweets: DataFrame, lexicon: Lexicon, columns: list[str] | None = None) -> DataFrame:
    """(``columns``, sentiment, passion, hits), scored once and materialised.

    ``columns`` are the tweet columns to keep (default: id and stateCode, what the report
    shows).

    The result is written as a Parquet table in the shared folder when the session has one (cutting
    lineage so a lost executor does not re-read and re-score the archive, and letting each section
    read only its columns), otherwise persisted.
    """
    m = F.col(MATCHED)
    keep = columns or REPORT_COLUMNS
    scored = lexicon.with_matches(tweets).select(
        *[c for c in TWEET_COLUMNS if c in keep],
        sentiment_of(m).alias("sentiment"), passion_of(m).alias("passion"), F.size(m).alias("hits"),
    )
    spark = scored.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return materialize(scored, "report-scores")
    return scored.persist(StorageLevel.MEMORY_AND_DISK)


def join_mode(scored: DataFrame) -> DataFrame:
    """Join-mode sentiment from already scored rows: per-id totals of the rows' scores, joined back,
    keeping ids with at least one matched word (equal to joining tokens to the lexicon)."""
    per_id = (
        scored.groupBy("id")
        .agg(F.sum("sentiment").cast("bigint").alias("_total"), F.max("hits").alias("_hits"))
        .filter(F.col("_hits") > 0)
    )
    return scored.drop("sentiment").join(per_id, "id").withColumn("sentiment", F.col("_total")).drop("_total", "_hits")


def _section(name: str, df: DataFrame, value: str, tweet: bool) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        "position",
        (F.col("id") if tweet else F.lit(None).cast("string")).alias("id"),
        (F.lit(None).cast("string") if tweet else F.col("stateCode")).alias("stateCode"),
        F.col(value).cast("double").alias("value"),
    )


def _top_tweets(name: str, scored: DataFrame, order: Column, value: str, n: int) -> DataFrame:
    """A section of tweets by ``order``, then id; tweets that tie on both look the same in the report."""
    return _section(name, R.top_n(scored, [order, F.col("id").asc()], n, ["id", value]), value, True)


def sentiment_report(
    tweets: DataFrame,
    lexicon: Lexicon,
    mode: str = "join",
    index: IndexStore | None = None,
    index_docs: DataFrame | None = None,
    index_order: list[str] | None = None,
    n_tweets: int = 5,
    n_states: int = 55,
) -> DataFrame:
    """Union of the five ranked sections (section, position, id, stateCode, value).

    ``mode`` ('join' by default, or 'lookup') scores the two sentiment sections; state sections
    always use lookup scores. With ``index``, ``index_docs`` (default: the tweets) are upserted into
    it by id before ranking.
    """
    if mode not in ("join", "lookup"):
        raise ValueError(f"mode must be 'join' or 'lookup', got {mode!r}")
    if index is not None:
        index.upsert(index_docs if index_docs is not None else tweets, index_order)
    scored = score_once(tweets, lexicon)
    ranked_sentiment = join_mode(scored) if mode == "join" else scored
    means = A.state_mean_scores(A.state_emotion(scored))
    parts = [
        _top_tweets("most_passionate", scored, F.col("passion").desc(), "passion", n_tweets),
        _top_tweets("most_positive", ranked_sentiment, F.col("sentiment").desc(), "sentiment", n_tweets),
        _top_tweets("most_negative", ranked_sentiment, F.col("sentiment").asc(), "sentiment", n_tweets),
        _section("states_by_passion", R.states_by_passion(means, n_states), "passion_score", False),
        _section("states_by_sentiment", R.states_by_sentiment(means, n_states), "sentiment_score", False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
