"""Properties linking the modes and totals; the live job end to end; connector options."""

import datetime as dt
import json
import os
import threading

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from moodflow.operators import aggregates as A
from moodflow.operators import scoring as S
from moodflow.schemas import LEXICON, STATUS, TOPIC_RECORD, TRACK_TERMS, TWEET
from moodflow.plans import jobs
from moodflow.sources.archive import END, archive_tweets_from_dirs
from moodflow.sources.topic import read_topic
from moodflow.streaming import jobs as streams
from tests import fixtures as fx

WORDS = ["good", "bad", "best", "superb", "meh", "n00b", "won't"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "3", "4"]), st.lists(st.sampled_from(WORDS), max_size=5),
                          st.sampled_from(["TX", "", "MA"])), min_size=1, max_size=8))
def test_modes_and_totals(spark, rows):
    lex = fx.lexicon(spark)
    df = fx.tweets(spark, [fx.tweet(i, " ".join(ws), state=s) for i, ws, s in rows])
    emotion = S.tweet_emotion(df, lex)
    totals = A.state_emotion(emotion).collect()
    assert sum(r.tweets for r in totals) == len(rows)
    assert all(r.passion >= abs(r.sentiment) for r in totals)
    # With unique ids, join mode keeps exactly the tweets that have a lexicon word, scored as in lookup mode.
    unique = df.dropDuplicates(["id"])
    lookup = {r.id: r.sentiment for r in S.tweet_sentiment(unique, lex).collect()}
    joined = {r.id: r.sentiment for r in S.sentiment_by_join(unique, lex).collect()}
    hit_ids = {r.id for r in S.word_scores(unique, lex).collect()}
    assert set(joined) == hit_ids
    assert all(joined[i] == lookup[i] for i in joined)


def _ferry_statuses():
    """Three made-up statuses: two of a ferry and one of something else."""
    place = lambda city, state: {"country": "United States", "place_type": "city", "full_name": f"{city}, {state}", "name": city}
    return [
        (71, "Night ferry to the lighthouse: superb view, bad coffee", None, place("Port Alder", "WA"),
         {"hashtags": [{"text": "lighthouse"}]}, dt.datetime(2031, 5, 2, 9)),
        (72, "Our FERRY crew won a good prize", None, place("Elm Quay", "ME"), {"hashtags": []}, dt.datetime(2031, 5, 2, 10)),
        (73, "Outstanding weather on the hill", None, place("Elm Quay", "ME"), {"hashtags": []}, dt.datetime(2031, 5, 2, 11)),
    ]


def _land(spark, root, statuses):
    """Write the tables of a live job, with one file for each status."""
    for k, status in enumerate(statuses):
        spark.createDataFrame([status], STATUS).coalesce(1).write.parquet(f"{root}/status_feed-{k}.parquet")
    spark.createDataFrame([("ferry",), ("paper boat",)], TRACK_TERMS).write.parquet(f"{root}/track_terms.parquet")
    spark.createDataFrame(fx.LEXICON_ROWS, LEXICON).write.parquet(f"{root}/sentiment_lexicon.parquet")


def _scores(records):
    return sorted((r.key, json.loads(r.value)["sentiment"], json.loads(r.value)["stateCode"]) for r in records.collect())


def test_tracked_statuses_become_scored_records(spark, scratch):
    root, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    _land(spark, root, _ferry_statuses())
    out = streams.live_sentiment_job(spark, root, buffering=True, index=True, archive=True, print_records=False,
                                     work_dir=work, max_files_per_trigger=1)
    assert _scores(out) == [("71", "2", "WA"), ("72", "6", "ME")]  # 5 - 3 and 3 + 3
    assert read_topic(spark, f"{work}/topics", "tweets-scored").count() == 2
    assert archive_tweets_from_dirs(spark, f"{work}/archive", line_sep=END).count() == 2


def test_live_job_takes_what_arrives_while_it_runs(spark, scratch):
    root, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    first, second, _ = _ferry_statuses()
    _land(spark, root, [first])
    late = spark.createDataFrame([second], STATUS).coalesce(1)
    landing = threading.Timer(6, lambda: late.write.parquet(f"{root}/status_feed-late.parquet"))
    landing.start()
    out = streams.live_sentiment_job(spark, root, buffering=True, print_records=False, work_dir=work,
                                     interval_s=0.5, timeout_s=25)
    landing.join()
    assert _scores(out) == [("71", "2", "WA"), ("72", "6", "ME")]


@pytest.mark.parametrize("buffering", [False, True])
def test_index_keeps_the_later_delivery_of_a_batch(spark, scratch, buffering):
    root, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    early = _ferry_statuses()[0]
    late = (early[0], "Ferry cancelled", *early[2:5], dt.datetime(2031, 5, 3))
    _land(spark, root, [])
    spark.createDataFrame([late, early], STATUS).coalesce(1).write.parquet(f"{root}/status_feed.parquet")
    streams.live_sentiment_job(spark, root, buffering=buffering, index=True, print_records=False, work_dir=work)
    docs = streams._live_index(spark, work).collect()
    assert [json.loads(d.doc)["text"] for d in docs] == ["Ferry cancelled"]


@pytest.fixture()
def connectors(spark, monkeypatch):
    """Connectors that aren't there: what they are asked for, as (action, format, options, path); reads find nothing."""
    calls, empty = [], {"kafka": spark.createDataFrame([], TOPIC_RECORD), "es": spark.createDataFrame([], TWEET)}

    class Stand:
        def __init__(self, action, kind):
            self.call = [action, kind, {}, None]

        def options(self, **settings):
            self.call[2] |= settings
            return self

        def mode(self, _):
            return self

        def finish(self, path=None):
            calls.append(tuple(self.call[:3]) + (path,))
            return empty[self.call[1]]

        save = load = finish

    for cls, action in ((DataFrameWriter, "write"), (DataFrameReader, "read")):
        real = cls.format
        monkeypatch.setattr(cls, "format", lambda self, kind, real=real, action=action: (
            Stand(action, kind) if kind in empty else real(self, kind)))
    return calls


def test_jobs_pass_locations_and_options_to_the_connectors(spark, scratch, connectors):
    root = os.path.join(scratch, "tables")
    _land(spark, root, [])
    spark.createDataFrame(_ferry_statuses(), STATUS).coalesce(1).write.parquet(f"{root}/status_feed.parquet")
    brokers, login = "kafka://broker-1:9092,broker-2:9092", {"kafka.security.protocol": "SSL"}

    jobs.topic_keyed_sink(spark, root, topic="posts", topic_location=brokers, topic_options=login)
    (_, kind, sent, _), (_, _, asked, _) = connectors
    assert kind == "kafka" and sent == {"kafka.bootstrap.servers": "broker-1:9092,broker-2:9092", "topic": "posts",
                                        "kafka.compression.type": "gzip", "kafka.acks": "all", **login}
    assert asked["subscribe"] == "posts" and asked["startingOffsets"] == "earliest" and login.items() <= asked.items()

    connectors.clear()
    index = {"index_location": "es://search-1:9200,search-2:9200/tweets", "index_options": {"es.net.ssl": "true"}}
    streams.live_sentiment_job(spark, root, index=True, print_records=False, work_dir=os.path.join(scratch, "work"), **index)
    jobs.sentiment_report(spark, "", archive=os.path.join(scratch, "work", "out"), lexicon_file=_word_list(scratch), indexing=True, **index)
    assert len(connectors) == 2
    for act, kind, settings, resource in connectors:
        assert (act, kind, resource) == ("write", "es", "tweets")
        assert settings["es.nodes"] == "search-1:9200,search-2:9200" and settings["es.mapping.id"] == "id" and settings["es.net.ssl"] == "true"
    with pytest.raises(ValueError, match="es://"):
        streams.live_sentiment_job(spark, root, index=True, index_location="/folder")


def _word_list(folder):
    path = os.path.join(folder, "words.tsv")
    with open(path, "w") as file:
        file.write("good\t3\n")
    return path


def test_command_line_lists_every_registered_job():
    from moodflow.cli import available

    jobs = available()
    assert {"sentiment_report", "live_sentiment_job", "harshest_and_nicest", "stream_sentiment"} <= set(jobs)
    assert all((f.__doc__ or "").strip() for f in jobs.values())


def test_hourly_buckets_are_utc_hours_in_any_session_zone(spark):
    from moodflow.operators.aggregates import hourly_sentiment

    # A made-up arrival at 10:45 UTC, bucketed while the session reads time in a half-hour-offset zone.
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1, 2)], "sentiment int, passion int").withColumn(
            "received_at", F.to_timestamp(F.lit("2026-01-01 10:45:00+00:00"))
        )
        row = hourly_sentiment(df).select(F.unix_seconds("hour").alias("s")).first()
        assert row.s % 3600 == 0 and row.s == int(dt.datetime(2026, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_command_line_runs_a_job_to_a_folder(spark, scratch):
    from moodflow.cli import main
    from tests.conftest import data_dir

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    out = os.path.join(scratch, "words")
    try:
        assert main(["run", "words_by_score", "--root", data_dir("sf0.001"), "--out", out, "--format", "json"]) == 0
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    written = spark.read.json(out)
    assert written.count() == spark.read.parquet(os.path.join(data_dir("sf0.001"), "sentiment_lexicon.parquet")).select("score").distinct().count()
