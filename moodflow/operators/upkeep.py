"""Operators for keeping the service in order: its stores alike, its lexicon complete, its reach known."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import words
from moodflow.lexicon import Lexicon
from moodflow.operators import scoring as S
from moodflow.schemas import TWEET_COLUMNS


def store_drift(topic: DataFrame, archive: DataFrame, index: DataFrame) -> DataFrame:
    """(id, in_topic, in_archive, in_index, differing) for tweets that the three stores don't hold alike.

    Each store is given as its current tweets, one for each id. ``differing`` names the fields in which
    the stores holding the tweet don't all agree; hashtags are compared as sets.
    """
    stores = {"topic": topic, "archive": archive, "index": index}
    fields = [c for c in TWEET_COLUMNS if c != "id"]
    compared = [F.array_sort(F.array_distinct(c)).alias(c) if c == "hashtags" else F.col(c) for c in fields]
    sides = [tweets.select("id", F.struct(*compared).alias(name)) for name, tweets in stores.items()]
    joined = reduce(lambda left, right: left.join(right, "id", "full"), sides)

    def differs(field: str) -> Column:
        pairs = [F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.col(f"{a}.{field}").eqNullSafe(F.col(f"{b}.{field}"))
                 for a, b in combinations(stores, 2)]
        return reduce(Column.__or__, pairs)

    held = [F.col(name).isNotNull().alias(f"in_{name}") for name in stores]
    differing = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in fields)))
    drift = joined.select("id", *held, differing.alias("differing"))
    return drift.where("not (in_topic and in_archive and in_index) or size(differing) > 0")


def retweet_reach(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(id, retweets, in_feed, sentiment, passion) for every status that others of the feed retweet.

    Counts each retweeting status once, however often it was delivered. A retweeted status that the
    feed holds is scored by its latest delivery (of equal times the greatest text), others are not.
    """
    original = F.col("retweeted_status.id")
    reach = statuses.where(original.isNotNull()).groupBy(original.alias("id")).agg(F.count_distinct("id").alias("retweets"))
    latest = statuses.groupBy("id").agg(F.max_by("text", F.struct("received_at", "text")).alias("text"))
    found = reach.join(latest.withColumn("in_feed", F.lit(True)), "id", "left")
    scored = S.with_emotion(found.withColumn("in_feed", F.coalesce("in_feed", F.lit(False))), lexicon)
    score = lambda c: F.when(F.col("in_feed"), F.col(c).cast("bigint")).alias(c)
    return scored.select(F.col("id").cast("string").alias("id"), "retweets", "in_feed", score("sentiment"), score("passion"))


def lexicon_candidates(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(word, tweets, sentiment_score) for every word of ``tweets`` that the lexicon lacks.

    ``sentiment_score`` is the mean lookup-mode sentiment of the tweets with the word, each counted once.
    """
    scored = S.with_emotion(tweets, lexicon)
    used = scored.select(F.explode(F.array_distinct(words("text"))).alias("word"), "sentiment")
    per_word = used.groupBy("word").agg(
        F.count(F.lit(1)).alias("tweets"), (F.sum("sentiment") / F.count(F.lit(1))).alias("sentiment_score"))
    return per_word.join(lexicon.matchable_table().select("word"), "word", "left_anti")
