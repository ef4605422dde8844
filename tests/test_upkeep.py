"""Store drift, retweet reach and lexicon candidates on made-up rows; the live job's sinks and report."""

import datetime as dt
import json

from moodflow.lexicon import Lexicon
from moodflow.operators import upkeep as U
from moodflow.schemas import STATUS
from moodflow.streaming import jobs as streams
from tests import fixtures as fx
from tests.compare import duck_rows
from tests.conftest import data_dir

FEED = "id long, text string, retweeted_status struct<id: long>, received_at timestamp"


def _words(spark, scores):
    return Lexicon.from_table(spark.createDataFrame(list(scores.items()), "word string, score int"))


def test_store_drift(spark):
    # made-up tweets
    alike, old, new = fx.tweet("1", "a"), fx.tweet("2", "b", city="Reno"), fx.tweet("2", None, city="Elko")
    rows = U.store_drift(
        fx.tweets(spark, [alike, old, fx.tweet("3", "only here")]),
        fx.tweets(spark, [alike, old]),
        fx.tweets(spark, [alike, new]),
    ).collect()
    assert {tuple(map(str, r)) for r in rows} == {
        ("2", "True", "True", "True", "['text', 'city']"),
        ("3", "True", "False", "False", "[]"),
    }


def test_retweet_reach(spark):
    # made-up statuses: 1 is retweeted by 2 (delivered twice) and 3, and delivered twice itself; 9 is not in the feed
    at = [dt.datetime(2026, 1, 1, h) for h in range(5)]
    feed = [(1, "bad", None, at[0]), (1, "good good", None, at[1]), (2, "rt", (1,), at[2]), (2, "rt", (1,), at[3]),
            (3, None, (1,), at[3]), (4, "rt", (9,), at[4]), (5, "rt", (3,), at[4])]
    found = U.retweet_reach(spark.createDataFrame(feed, FEED), _words(spark, {"good": 2, "bad": -3}))
    assert sorted(map(tuple, found.collect())) == [("1", 2, True, 4, 4), ("3", 1, True, 0, 0), ("9", 1, False, None, None)]


def test_lexicon_candidates(spark):
    # made-up tweets
    tweets = fx.tweets(spark, [fx.tweet("1", "Good sun, SUN!"), fx.tweet("2", "bad sun"), fx.tweet("3", "rain")])
    found = U.lexicon_candidates(tweets, _words(spark, {"good": 2, "bad": -3}))
    assert sorted(map(tuple, found.collect())) == [("rain", 1, 0.0), ("sun", 2, -0.5)]


def test_live_sinks_hold_the_newest_delivery_whatever_the_order(spark, scratch):
    # made-up statuses that arrive in two files, the later delivery first
    place = ("United States", "city", "Reno, NV", "Reno")
    terms = spark.createDataFrame([("sunny",)], "term string")
    terms.write.parquet(f"{scratch}/track_terms.parquet")
    status = lambda text, hour: (7, text, None, place, ([],), dt.datetime(2026, 1, 1, hour))
    for name, row in (("status_feed-a", status("sunny good", 9)), ("status_feed-b", status("sunny bad", 8))):
        spark.createDataFrame([row], STATUS).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    held = streams.live_sinks(spark, scratch, lexicon=_words(spark, {"good": 2, "bad": -3}), max_files_per_trigger=1,
                              print_records=False).collect()
    texts = lambda sink: sorted(json.loads(r.value)["text"] for r in held if r.sink == sink)
    assert texts("index") == ["sunny good"]
    assert texts("input_topic") == texts("archive") == texts("output_topic") == ["sunny bad", "sunny good"]
    assert {json.loads(r.value)["sentiment"] for r in held if r.sink == "output_topic"} == {"2", "-3"}


def test_live_archive_report_ranks_what_the_live_job_saved(spark):
    root = data_dir("sf0.001")
    report = streams.live_archive_report(spark, root, print_records=False).collect()
    _, tracked = duck_rows("SELECT DISTINCT CAST(id AS VARCHAR) FROM status_feed", "sf0.001")
    ids = {r.id for r in report if r.id is not None}
    assert ids and ids <= {t[0] for t in tracked}
    assert {r.section for r in report} == {"most_passionate", "most_positive", "most_negative", "states_by_passion",
                                           "states_by_sentiment"}
