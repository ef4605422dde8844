"""Encoded and scored records against JSON built in Python from the same rows; preview bounds."""

import json
import os

from moodflow.plans import jobs
from moodflow.sources.archive import END, archive_tweets_from_dirs
from moodflow.streaming import jobs as streams
from tests.conftest import data_dir

FIELDS = ["id", "text", "hashtags", "retweet", "countryCode", "stateCode", "city"]


def _expected(row, extra=None):
    d = {f: (list(row[f]) if f == "hashtags" else row[f]) for f in FIELDS}
    d.update(extra or {})
    return list(d.items())


def test_encoded_records_hold_the_rows(spark):
    root = data_dir("sf0.01")
    rows = jobs.drop_retweets(spark, root).collect()
    got = sorted((r.key, json.loads(r.value, object_pairs_hook=list)) for r in jobs.encode_records(spark, root).collect())
    want = sorted((r.id, _expected(r)) for r in rows)
    assert got == want


def test_scored_records_hold_the_scored_rows(spark):
    root = data_dir("sf0.01")
    scored = jobs.S.tweet_sentiment(jobs.topic_tweets(spark, root), jobs.lexicon(spark, root)).collect()
    got = sorted((r.key, json.loads(r.value, object_pairs_hook=list)) for r in jobs.scored_records(spark, root).collect())
    want = sorted((r.id, _expected(r, {"sentiment": str(r.sentiment)})) for r in scored)
    assert got == want


def test_previews_show_at_most_n_rows_per_batch(spark, scratch):
    root = data_dir("sf0.01")
    shown = streams.stream_preview(spark, root, n=7, work_dir=os.path.join(scratch, "a"))
    assert 0 < shown.count() <= 7 * shown.select("batch").distinct().count()
    statuses = streams.feed_preview(spark, root, n=3, work_dir=os.path.join(scratch, "b"))
    assert 0 < statuses.count() <= 3 * statuses.select("batch").distinct().count()
    scored = streams.stream_preview(spark, root, scored=True, work_dir=os.path.join(scratch, "c"))
    assert scored.count() == jobs.drop_retweets(spark, root).count()


def test_archive_directories_read_back(spark, scratch):
    root = data_dir("sf0.01")
    w = os.path.join(scratch, "w")
    streams.stream_archive(spark, root, work_dir=w)
    from_dirs = archive_tweets_from_dirs(spark, os.path.join(w, "archive"), on_malformed="drop", line_sep=END)
    assert from_dirs.count() == jobs.decode_records(spark, root).count()
