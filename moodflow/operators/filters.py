"""Row filters: retweets, tracked keywords, known locations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import words
from moodflow.sources.storage import pin_rows

# Tracked terms are inlined into the filter expression up to this many; beyond it the terms are
# matched by a join on their tokens.
TERMS_INLINE_LIMIT = 1_000


def drop_retweets(tweets: DataFrame) -> DataFrame:
    """Keep original tweets only (retweet is false)."""
    return tweets.filter(F.col("retweet") == F.lit(False))


def located_tweets(tweets: DataFrame) -> DataFrame:
    """Keep tweets whose country, state and city are all non-empty (white space counts as known)."""
    return tweets.filter((F.col("countryCode") != "") & (F.col("stateCode") != "") & (F.col("city") != ""))


def term_tokens(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """(term, tokens): each distinct stored term with its sorted distinct word tokens."""
    return (
        terms.select(F.col(term_col).alias("term"))
        .filter(F.col("term").isNotNull())
        .distinct()
        .select("term", F.array_sort(F.array_distinct(words("term"))).alias("tokens"))
    )


def load_terms(terms: DataFrame, term_col: str = "term", limit: int = TERMS_INLINE_LIMIT) -> list[tuple[str, list[str]]] | None:
    """The distinct terms and their tokens on the driver, or None when there are more than ``limit`` rows.

    Tokens are computed by Spark (the same lower-casing as for texts); at most ``limit`` + 1 rows
    are fetched, so an oversized list never reaches the driver whole.
    """
    rows = (
        terms.select(F.col(term_col).alias("term"))
        .filter(F.col("term").isNotNull())
        .select("term", words("term").alias("tokens"))
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        return None
    out = {r["term"]: sorted(set(r["tokens"])) for r in rows}
    return sorted(out.items())


def _with_tokens(text_col: str, body) -> Column:
    """Evaluate ``body(present)`` where ``present`` is the text's distinct tokens, tokenising once.

    The tokens are bound through a one-element array and a lambda, so the tokenizer runs once per
    row however many terms the body checks.
    """
    return F.get(F.transform(F.array(F.array_distinct(words(text_col))), body), 0)


def _all_present(present: Column, tokens: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.array_contains(present, F.lit(t)) for t in tokens])


def track_filter(tweets: DataFrame, terms: DataFrame, term_col: str = "term", text_col: str = "text") -> DataFrame:
    """Keep tweets mentioning at least one tracked term; terms without tokens are ignored.

    A tweet mentions a term when every token of the term is among the tweet's tokens (order and
    adjacency free). When no term has tokens every tweet is kept. Case and white space do not matter.
    """
    loaded = load_terms(terms, term_col)
    if loaded is not None:
        token_sets = sorted({tuple(toks) for _, toks in loaded if toks})
        if not token_sets:
            return tweets
        keep = _with_tokens(text_col, lambda p: reduce(lambda a, b: a | b, [_all_present(p, list(ts)) for ts in token_sets]))
        return tweets.filter(keep)
    tt = term_tokens(terms, term_col)
    if tt.filter(F.size("tokens") > 0).isEmpty():
        return tweets
    matched = _matched_rows_by_join(tweets, tt, text_col)
    return matched.filter(F.size("_terms") > 0).drop("_rid", "_terms")


def matched_terms(text_col: str, loaded: list[tuple[str, list[str]]]) -> Column:
    """array<string>: the stored terms (from :func:`load_terms`) the text mentions."""
    with_tokens = [(term, toks) for term, toks in loaded if toks]
    if not with_tokens:
        return F.array().cast("array<string>")
    return _with_tokens(
        text_col,
        lambda p: F.array_compact(F.array(*[F.when(_all_present(p, toks), F.lit(term)) for term, toks in with_tokens])),
    )


def _matched_rows_by_join(tweets: DataFrame, tt: DataFrame, text_col: str) -> DataFrame:
    """Rows with ``_terms``: the terms they mention, found by joining tokens (for large term lists)."""
    base = pin_rows(tweets.withColumn("_rid", F.monotonically_increasing_id()))
    need = tt.filter(F.size("tokens") > 0).select("term", F.size("tokens").alias("_need"), F.explode("tokens").alias("tok"))
    have = base.select("_rid", F.explode(F.array_distinct(words(text_col))).alias("tok"))
    hits = (
        have.join(need, "tok")
        .groupBy("_rid", "term", "_need")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == F.col("_need"))
        .groupBy("_rid")
        .agg(F.collect_list("term").alias("_terms"))
    )
    return base.join(hits, "_rid", "left").withColumn(
        "_terms", F.coalesce(F.col("_terms"), F.array().cast("array<string>"))
    )
