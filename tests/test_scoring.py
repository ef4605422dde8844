"""Tokens, lookup and join scoring, passion, and the large-lexicon join path."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.functions.text import split_tokens, words
from moodflow.operators import scoring as S
from tests import fixtures as fx

TOKEN_CASES = [
    ("", [""], 0, 0, False),
    ("!!!", [], 0, 0, False),
    ("Good, bad!", ["good", "bad"], 0, 6, True),
    ("#Good day", ["", "good", "day"], 3, 3, True),
    ("good good", ["good", "good"], 6, 6, True),
    ("not good", ["not", "good"], 3, 3, True),
    ("I won't go", ["i", "won", "t", "go"], 3, 3, True),
    ("naïve", ["na", "ve"], 0, 0, False),
    ("good_day n00b", ["good_day", "n00b"], -2, 2, True),
    ("Tab\tGOOD\nline\n", ["tab", "good", "line"], 3, 3, True),
    ("cool-headed Capital capital", ["cool", "headed", "capital", "capital"], 0, 0, False),
]


@pytest.mark.parametrize("text,tokens,sentiment,passion,kept", TOKEN_CASES)
def test_tokens_and_scores(spark, text, tokens, sentiment, passion, kept):
    lex = fx.lexicon(spark)
    df = fx.tweets(spark, [fx.tweet("1", text)])
    assert [r.word for r in S.tweet_words(df).orderBy("pos").collect()] == tokens
    row = S.tweet_emotion(df, lex).first()
    assert (row.sentiment, row.passion, row["count"]) == (sentiment, passion, 1)
    assert (S.sentiment_by_join(df, lex).count() == 1) == kept


def test_null_text_has_no_tokens(spark):
    df = fx.tweets(spark, [fx.tweet("1", None)])
    assert S.tweet_words(df).count() == 0
    assert S.tweet_sentiment(df, fx.lexicon(spark)).first().sentiment == 0


def test_positions_are_zero_based(spark):
    df = fx.tweets(spark, [fx.tweet("7", "#a b")])
    assert [(r.pos, r.word) for r in S.tweet_words(df).orderBy("pos").collect()] == [(0, ""), (1, "a"), (2, "b")]


def test_repeated_ids_differ_between_modes(spark):
    lex = fx.lexicon(spark)
    df = fx.tweets(spark, [fx.tweet("7", "good"), fx.tweet("7", "good"), fx.tweet("8", "bad good")])
    lookup = sorted((r.id, r.sentiment) for r in S.score_tweets(df, lex, "lookup").collect())
    join = sorted((r.id, r.sentiment) for r in S.score_tweets(df, lex, "join").collect())
    assert lookup == [("7", 3), ("7", 3), ("8", 0)]
    assert join == [("7", 6), ("7", 6), ("8", 0)]
    assert sorted((r.id, r.sentiment) for r in S.sentiment_by_id(df, lex).collect()) == [("7", 6), ("8", 0)]


def test_word_scores_sum_to_lookup_sentiment(spark):
    lex = fx.lexicon(spark)
    df = fx.tweets(spark, [fx.tweet(str(i), t) for i, t in enumerate(["good bad best", "superb superb", "none"])])
    per_id = {r.id: r.s for r in S.word_scores(df, lex).groupBy("id").agg(F.sum("score").alias("s")).collect()}
    for r in S.tweet_sentiment(df, lex).collect():
        assert per_id.get(r.id, 0) == r.sentiment


def test_large_lexicon_join_path_matches_inline(spark):
    texts = [t for t, *_ in TOKEN_CASES] + [None, "good bad good n00b won"]
    df = fx.tweets(spark, [fx.tweet(str(i), t) for i, t in enumerate(texts)])
    inline = fx.lexicon(spark)
    joined = fx.lexicon(spark, inline_limit=1)
    assert not joined.inline
    a = sorted(tuple(r) for r in S.tweet_emotion(df, inline).collect())
    b = sorted(tuple(r) for r in S.tweet_emotion(df, joined).collect())
    assert a == b


def test_unicode_lowercasing_happens_before_splitting(spark):
    df = spark.createDataFrame([("ÉCOLE Good",)], "t string")
    assert df.select(words("t")).first()[0] == ["cole", "good"]
    assert df.select(split_tokens("t")).first()[0] == ["", "cole", "good"]


VOCAB = ["good", "bad", "best", "superb", "n00b", "meh", "won't", "#good", "Bad!", "naïve", "", "  "]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(VOCAB), max_size=8), min_size=1, max_size=6))
def test_emotion_laws(spark, texts):
    lex = fx.lexicon(spark)
    df = fx.tweets(spark, [fx.tweet(str(i), " ".join(ws)) for i, ws in enumerate(texts)])
    for r in S.tweet_emotion(df, lex).collect():
        assert r.passion >= abs(r.sentiment)
        assert (r.passion - r.sentiment) % 2 == 0
