"""Aggregations over scored tweets.

Every grouping here is a hash aggregate with a map-side partial step, so a hot group (one state
holding a large share of all tweets) is reduced to one partial row per task before the shuffle.
Totals are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import words
from moodflow.lexicon import Lexicon
from moodflow.operators.filters import _matched_rows_by_join, load_terms, matched_terms, term_tokens
from moodflow.operators.scoring import with_emotion


def _mean(total: str, n: str = "tweets"):
    return F.col(total).cast("double") / F.col(n)


def emotion_totals(emotion: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: tweets, sentiment and passion totals (bigint)."""
    return emotion.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.sum("sentiment").cast("bigint").alias("sentiment"),
        F.sum("passion").cast("bigint").alias("passion"),
    )


def emotion_totals_of_texts(tweets: DataFrame, lexicon: Lexicon, keys: list[str]) -> DataFrame:
    """:func:`emotion_totals` of tweets that are not scored yet, in a single aggregation.

    So it also works on streams with a lexicon too large to be inlined: each tweet becomes a row that
    counts it and a row for each word, and the words are joined to the lexicon.
    """
    if lexicon.inline:
        return emotion_totals(with_emotion(tweets, lexicon), keys)
    tweet = F.array(F.lit(None).cast("string"))
    rows = tweets.select(*keys, F.explode(F.concat(tweet, words("text"))).alias("word"))
    score = F.coalesce(F.col("score"), F.lit(0))
    return rows.join(lexicon.matchable_table(), "word", "left").groupBy(*keys).agg(
        F.count_if(F.col("word").isNull()).alias("tweets"),
        F.sum(score).cast("bigint").alias("sentiment"),
        F.sum(F.abs(score)).cast("bigint").alias("passion"),
    )


def state_emotion(emotion: DataFrame) -> DataFrame:
    """(stateCode, tweets, sentiment, passion); "" is a group of its own."""
    return emotion_totals(emotion, ["stateCode"])


def state_mean_scores(totals: DataFrame) -> DataFrame:
    """(stateCode, sentiment_score, passion_score): per-tweet means from :func:`state_emotion`."""
    return totals.select(
        "stateCode", _mean("sentiment").alias("sentiment_score"), _mean("passion").alias("passion_score")
    )


def country_emotion(emotion: DataFrame) -> DataFrame:
    """Per countryCode: tweets, sentiment, passion and both per-tweet means."""
    return emotion_totals(emotion, ["countryCode"]).select(
        "countryCode", "tweets", "sentiment", "passion",
        _mean("sentiment").alias("sentiment_score"), _mean("passion").alias("passion_score"),
    )


def city_emotion(emotion: DataFrame) -> DataFrame:
    """Per (countryCode, stateCode, city): tweets, sentiment, passion and mean sentiment."""
    return emotion_totals(emotion, ["countryCode", "stateCode", "city"]).select(
        "countryCode", "stateCode", "city", "tweets", "sentiment", "passion",
        _mean("sentiment").alias("sentiment_score"),
    )


def sentiment_distribution(emotion: DataFrame) -> DataFrame:
    """(sentiment, tweets, passion_total): how many tweets score each value."""
    return emotion.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("tweets"), F.sum("passion").cast("bigint").alias("passion_total")
    )


def hashtag_sentiment(scored: DataFrame) -> DataFrame:
    """(hashtag, tweets, sentiment, sentiment_score) over tweets carrying each tag (once per row)."""
    return (
        scored.select(F.explode(F.array_distinct("hashtags")).alias("hashtag"), "sentiment")
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("tweets"), F.sum("sentiment").cast("bigint").alias("sentiment"))
        .withColumn("sentiment_score", _mean("sentiment"))
    )


def state_sentiment_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(stateCode, tweets, p50, p90): approximate quantiles of sentiment per state.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank error 1/accuracy) and
    returns values present in the group.
    """
    q = F.percentile_approx("sentiment", [0.5, 0.9], accuracy)
    return scored.groupBy("stateCode").agg(F.count(F.lit(1)).alias("tweets"), q.alias("_q")).select(
        "stateCode", "tweets", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def approx_distinct_hashtags_by_state(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(stateCode, tweets, distinct_hashtags): exact row counts, HyperLogLog++ distinct tag estimates.

    Each row is exploded with positions (outer, so rows without tags stay); the row is counted at
    its first position only, and the sketch ignores the NULL tag of a tagless row.
    """
    exploded = tweets.select("stateCode", F.posexplode_outer("hashtags").alias("_pos", "_tag"))
    return exploded.groupBy("stateCode").agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("tweets"),
        F.approx_count_distinct("_tag", rsd).alias("distinct_hashtags"),
    )


def tracked_term_sentiment(scored: DataFrame, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """(term, tweets, sentiment, sentiment_score) for every distinct stored term, matched or not.

    A row mentions a term when all of the term's tokens are among the text's tokens; a row may count
    for several terms; a term without tokens mentions nothing; the score is NULL without tweets.
    """
    loaded = load_terms(terms, term_col)
    if loaded is not None:
        hits = scored.select(F.explode(matched_terms("text", loaded)).alias("term"), "sentiment")
    else:
        hits = _matched_rows_by_join(scored, term_tokens(terms, term_col), "text").select(
            F.explode("_terms").alias("term"), "sentiment"
        )
    per_term = hits.groupBy("term").agg(
        F.count(F.lit(1)).alias("tweets"), F.sum("sentiment").cast("bigint").alias("sentiment")
    )
    all_terms = term_tokens(terms, term_col).select("term")
    return (
        all_terms.join(per_term, "term", "left")
        .select(
            "term",
            F.coalesce("tweets", F.lit(0)).cast("bigint").alias("tweets"),
            F.coalesce("sentiment", F.lit(0)).cast("bigint").alias("sentiment"),
        )
        .withColumn("sentiment_score", F.when(F.col("tweets") > 0, _mean("sentiment")))
    )


def hour_of(time_col: str) -> Column:
    """The UTC hour of a time, whatever the session's time zone: the bucket is computed from epoch seconds."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(time_col)) / 3600) * 3600)


def hourly_sentiment(emotion: DataFrame, time_col: str = "received_at") -> DataFrame:
    """(hour, tweets, sentiment, passion, sentiment_score) per UTC hour of arrival."""
    hours = emotion_totals(emotion.withColumn("hour", hour_of(time_col)), ["hour"])
    return hours.withColumn("sentiment_score", _mean("sentiment"))

