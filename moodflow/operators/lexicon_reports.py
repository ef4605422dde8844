"""Reports on the lexicon itself and on how the archived text uses it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import is_matchable_word, words
from moodflow.lexicon import MATCHED, Lexicon


def words_by_score(lexicon: Lexicon) -> DataFrame:
    """(score, n, words): the lexicon's words grouped by score, sorted; bounded by the lexicon's size."""
    return lexicon.table.groupBy("score").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("word")).alias("words")
    )


def harshest_and_nicest(lexicon: Lexicon) -> DataFrame:
    """One row: every word at the lowest score present and every word at the highest; none if empty."""
    groups = words_by_score(lexicon)
    return groups.agg(
        F.min("score").alias("harshest_score"),
        F.min_by("words", "score").alias("harshest"),
        F.max("score").alias("nicest_score"),
        F.max_by("words", "score").alias("nicest"),
    ).filter(F.col("harshest_score").isNotNull())


def unmatchable_lexicon_entries(lexicon: Lexicon) -> DataFrame:
    """(word, score) entries that can never equal a token (phrases, hyphens, capitals, non-ASCII, "")."""
    return lexicon.table.filter(~is_matchable_word("word"))


def lexicon_word_hits(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(word, score, occurrences, tweets, contribution) for every lexicon entry, unseen ones as zeros.

    Each row contributes one (word, count) pair per distinct matched word, so the shuffle carries
    at most one record per word and row before the partial aggregate.
    """
    m = F.col(MATCHED)
    per_row = lexicon.with_matches(tweets).select(
        F.explode(
            F.transform(
                F.array_distinct(F.transform(m, lambda x: x["word"])),
                lambda w: F.struct(w.alias("word"), F.size(F.filter(m, lambda x: x["word"] == w)).alias("n")),
            )
        ).alias("h")
    )
    hits = per_row.groupBy(F.col("h.word").alias("word")).agg(
        F.sum("h.n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("tweets")
    )
    return (
        lexicon.table.join(hits, "word", "left")
        .select(
            "word",
            "score",
            F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
            F.coalesce("tweets", F.lit(0)).cast("bigint").alias("tweets"),
        )
        .withColumn("contribution", (F.col("score") * F.col("occurrences")).cast("bigint"))
    )


def lexicon_coverage(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row: tweet_rows, tokens, matched_tokens, tweets_with_match, words_used, lexicon_entries.

    Tweet rows and lexicon entries are unioned into one input and summarised by a single global
    aggregate; distinct words used are bounded by the lexicon's size.
    """
    m = F.col(MATCHED)
    rows = lexicon.with_matches(tweets).select(
        F.lit("tweet").alias("_kind"),
        F.size(words("text")).cast("bigint").alias("_tokens"),
        F.size(m).cast("bigint").alias("_matched"),
        F.array_distinct(F.transform(m, lambda x: x["word"])).alias("_used"),
    )
    entries = lexicon.table.select(
        F.lit("entry").alias("_kind"),
        F.lit(0).cast("bigint").alias("_tokens"),
        F.lit(0).cast("bigint").alias("_matched"),
        F.array().cast("array<string>").alias("_used"),
    )
    both = rows.unionByName(entries).select("*", F.posexplode_outer("_used").alias("_p", "_word"))
    first = F.col("_p").isNull() | (F.col("_p") == 0)
    is_tweet = F.col("_kind") == "tweet"
    return both.agg(
        F.count_if(is_tweet & first).alias("tweet_rows"),
        F.sum(F.when(is_tweet & first, F.col("_tokens")).otherwise(0)).cast("bigint").alias("tokens"),
        F.sum(F.when(is_tweet & first, F.col("_matched")).otherwise(0)).cast("bigint").alias("matched_tokens"),
        F.count_if(is_tweet & first & (F.col("_matched") > 0)).alias("tweets_with_match"),
        F.count_distinct("_word").alias("words_used"),
        F.count_if(~is_tweet).alias("lexicon_entries"),
    )
