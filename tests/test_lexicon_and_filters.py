"""Loading and validating the lexicon, lexicon reports, keyword tracking and location filters."""

import os

import pytest

from moodflow.lexicon import Lexicon, LexiconError
from moodflow.operators import aggregates as A
from moodflow.operators import filters as FL
from moodflow.operators import lexicon_reports as LR
from moodflow.operators import scoring as S
from moodflow.schemas import LEXICON
from moodflow.sources.lexicon import load_lexicon, read_lexicon_tsv
from tests import fixtures as fx


def _tsv(scratch, lines):
    """Write a made-up word list for a test."""
    path = os.path.join(scratch, "words.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    return path


def test_tsv_lexicon_keeps_words_as_stored(spark, scratch):
    path = _tsv(scratch, ["good\t3", "not good\t-2", " spaced \t1", "naïve\t-2", 'quo"te\t0', "bad\t-3"])
    lex = load_lexicon(spark, path)
    assert sorted(map(tuple, lex.table.collect())) == sorted(
        [("good", 3), ("not good", -2), (" spaced ", 1), ("naïve", -2), ('quo"te', 0), ("bad", -3)]
    )
    assert lex.size == 6


def test_tsv_lexicon_faults(spark, scratch):
    with pytest.raises(LexiconError):
        load_lexicon(spark, _tsv(scratch, ["good\t3", "good\t2"]))
    with pytest.raises(Exception):
        load_lexicon(spark, _tsv(scratch, ["good\t3", "bad"]))
    with pytest.raises(LexiconError):
        Lexicon.from_table(spark.createDataFrame([("good", 3), ("bad", None)], LEXICON))
    with pytest.raises(Exception):
        read_lexicon_tsv(spark, _tsv(scratch, ["good\tthree"])).collect()


def test_empty_lexicon(spark):
    lex = Lexicon.from_table(spark.createDataFrame([], LEXICON))
    assert lex.table.count() == 0
    assert LR.harshest_and_nicest(lex).count() == 0
    df = fx.tweets(spark, [fx.tweet("1", "good")])
    assert S.tweet_sentiment(df, lex).first().sentiment == 0


def test_harshest_and_nicest(spark):
    r = LR.harshest_and_nicest(fx.lexicon(spark)).first()
    assert (r.harshest_score, r.harshest) == (-5, ["bastard"])
    assert (r.nicest_score, r.nicest) == (5, ["outstanding", "superb"])
    same = LR.harshest_and_nicest(fx.lexicon(spark, [("a", 1), ("b", 1)])).first()
    assert same.harshest == same.nicest == ["a", "b"]


def test_unmatchable_entries(spark):
    got = sorted(r.word for r in LR.unmatchable_lexicon_entries(fx.lexicon(spark)).collect())
    assert got == ["Capital", "cool-headed", "naïve", "not good"]


def test_words_by_score_adds_up(spark):
    lex = fx.lexicon(spark)
    rows = LR.words_by_score(lex).collect()
    assert sum(r.n for r in rows) == lex.size
    assert all(r.words == sorted(r.words) for r in rows)


def test_word_hits_and_coverage(spark):
    lex = fx.lexicon(spark)
    df = fx.tweets(spark, [fx.tweet("1", "good good bad"), fx.tweet("1", "good good bad"), fx.tweet("2", "nothing here")])
    hits = {r.word: r for r in LR.lexicon_word_hits(df, lex).collect()}
    assert len(hits) == lex.size
    assert (hits["good"].occurrences, hits["good"].tweets, hits["good"].contribution) == (4, 2, 12)
    assert hits["not good"].occurrences == 0
    cov = LR.lexicon_coverage(df, lex).first()
    assert tuple(cov) == (3, 8, 6, 2, 2, lex.size)


TERMS = ["Good ", "weacoudaikool  WOKEM", "!!!", "Good "]


@pytest.mark.parametrize("limit", [None, 1])
def test_track_filter(spark, limit, monkeypatch):
    if limit:
        monkeypatch.setattr(FL, "TERMS_INLINE_LIMIT", limit)
        monkeypatch.setattr(FL.load_terms, "__defaults__", ("term", limit))
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    df = fx.tweets(spark, [
        fx.tweet("1", "so GOOD"), fx.tweet("2", "wokem then weacoudaikool"), fx.tweet("3", "weacoudaikool only"),
        fx.tweet("4", None), fx.tweet("5", "goodness"),
    ])
    assert sorted(r.id for r in FL.track_filter(df, terms).collect()) == ["1", "2"]
    none = spark.createDataFrame([("!!!",)], "term string")
    assert FL.track_filter(df, none).count() == 5


def test_tracked_term_sentiment(spark):
    lex = fx.lexicon(spark)
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    df = S.tweet_sentiment(fx.tweets(spark, [fx.tweet("1", "good"), fx.tweet("2", "good bad"), fx.tweet("3", None)]), lex)
    out = {r.term: r for r in A.tracked_term_sentiment(df, terms).collect()}
    assert set(out) == {"Good ", "weacoudaikool  WOKEM", "!!!"}
    assert (out["Good "].tweets, out["Good "].sentiment, out["Good "].sentiment_score) == (2, 3, 1.5)
    assert (out["!!!"].tweets, out["!!!"].sentiment_score) == (0, None)


def test_located_and_retweets(spark):
    df = fx.tweets(spark, [
        fx.tweet("1", "a", state="TX", country="US", city="Austin"),
        fx.tweet("2", "b", state=" ", country="US", city="Austin"),
        fx.tweet("3", "c", state="", country="US", city="Austin", retweet=True),
    ])
    assert sorted(r.id for r in FL.located_tweets(df).collect()) == ["1", "2"]
    assert sorted(r.id for r in FL.drop_retweets(df).collect()) == ["1", "2"]
