"""Score tweets against a lexicon.

*Lookup mode* scores every row on its own text (unknown words score 0, every row kept). *Join mode*
joins token occurrences to the lexicon, totals the scores per tweet id and joins the totals back:
a tweet whose id has no lexicon word is dropped, and rows sharing an id all carry the id's total.
Passion is the sum of absolute word scores, not the absolute sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import split_tokens, words
from moodflow.lexicon import MATCHED, Lexicon, passion_of, sentiment_of
from moodflow.schemas import TWEET_COLUMNS

MODES = ("lookup", "join")


def tweet_words(tweets: DataFrame) -> DataFrame:
    """(id, pos, word): one row per token occurrence, 0-based positions, split like a JVM string split."""
    return tweets.select("id", F.posexplode(split_tokens("text")).alias("pos", "word"))


def with_emotion(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add int columns ``sentiment`` and ``passion`` (lookup mode), tokenising each text once."""
    m = F.col(MATCHED)
    return (
        lexicon.with_matches(tweets, text_col)
        .withColumn("sentiment", sentiment_of(m))
        .withColumn("passion", passion_of(m))
        .drop(MATCHED)
    )


def tweet_sentiment(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tweets with lookup-mode ``sentiment`` (int); every row kept."""
    return with_emotion(tweets, lexicon).select(*TWEET_COLUMNS, "sentiment")


def tweet_passion(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tweets with ``passion`` (int), the sum of absolute word scores; every row kept."""
    return with_emotion(tweets, lexicon).select(*TWEET_COLUMNS, "passion")


def tweet_emotion(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tweets with the additive emotion triple: ``sentiment``, ``passion`` and ``count`` = 1."""
    return with_emotion(tweets, lexicon).select(*TWEET_COLUMNS, "sentiment", "passion", F.lit(1).alias("count"))


def word_scores(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(id, word, score): every token occurrence that equals a lexicon word.

    Tokens are exploded and equi-joined to the lexicon; a lexicon within the inline bound is
    broadcast, so the join needs no shuffle.
    """
    toks = tweets.select("id", F.explode(words("text")).alias("word"))
    return toks.join(lexicon.matchable_table(), "word").select("id", "word", "score")


def _id_totals(scored_rows: DataFrame) -> DataFrame:
    """(id, sentiment bigint) for ids with at least one matched word, from rows with ``s`` and ``hits``.

    The total of an id's matched word scores equals the sum of its rows' lookup scores, so join mode
    is computed from per-row scores with a partial aggregate per id: the shuffle carries one partial
    row per id and task instead of one row per token occurrence.
    """
    return (
        scored_rows.groupBy("id")
        .agg(F.sum("s").cast("bigint").alias("sentiment"), F.max("hits").alias("_hits"))
        .filter(F.col("_hits") > 0)
        .drop("_hits")
    )


def _row_scores(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    m = F.col(MATCHED)
    return lexicon.with_matches(tweets).select(*TWEET_COLUMNS, sentiment_of(m).alias("s"), F.size(m).alias("hits"))


def sentiment_by_id(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(id, sentiment bigint): matched scores totalled per id; ids without a match give no row."""
    return _id_totals(_row_scores(tweets, lexicon).select("id", "s", "hits"))


def sentiment_by_join(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Join mode: every tweet row whose id has a lexicon word, with the id's total as ``sentiment``.

    Rows sharing an id all carry the id's total; an id whose scores cancel keeps 0. The totals are
    joined back on id (AQE splits a hot id's partition on the row side).
    """
    return tweets.join(sentiment_by_id(tweets, lexicon), "id").select(*TWEET_COLUMNS, "sentiment")


def score_tweets(tweets: DataFrame, lexicon: Lexicon, mode: str = "lookup") -> DataFrame:
    """Tweets with ``sentiment`` in the given mode ('lookup': int, every row; 'join': bigint)."""
    if mode == "lookup":
        return tweet_sentiment(tweets, lexicon)
    if mode == "join":
        return sentiment_by_join(tweets, lexicon)
    raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
