"""Streams over several landed files: results equal batch results, across batch boundaries and restarts."""

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from moodflow.operators import aggregates as A
from moodflow.operators import filters as FL
from moodflow.operators import ingest as IN
from moodflow.operators import records as RC
from moodflow.operators import scoring as S
from moodflow.sources.lexicon import lexicon_from_tables
from moodflow.sources.tables import read_table
from moodflow.streaming import jobs
from tests.conftest import data_dir


def _land(src_root: str, dst_root: str, table: str, parts: int, first: int = 0, upto: int | None = None) -> None:
    """Split a table into ``parts`` files and land files ``first``..``upto``-1 in ``dst_root``."""
    t = pq.read_table(f"{src_root}/{table}.parquet")
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(first, upto if upto is not None else parts):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{dst_root}/{table}-{i}.parquet")


def _static(src_root: str, dst_root: str) -> None:
    for t in ("sentiment_lexicon", "track_terms"):
        shutil.copy(f"{src_root}/{t}.parquet", f"{dst_root}/{t}.parquet")


def _rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.fixture()
def landing(scratch):
    src = data_dir("sf0.01")
    dst = os.path.join(scratch, "landing")
    os.makedirs(dst)
    _static(src, dst)
    return src, dst


def test_stream_sentiment_over_batches_and_restart(spark, landing, scratch):
    src, dst = landing
    work = os.path.join(scratch, "work")
    _land(src, dst, "topic_messages", 3, 0, 2)
    first = jobs.stream_sentiment(spark, dst, work_dir=work, max_files_per_trigger=1)
    _land(src, dst, "topic_messages", 3, 2, 3)
    again = jobs.stream_sentiment(spark, dst, work_dir=work, max_files_per_trigger=1)
    lex = lexicon_from_tables(spark, src)
    expected = S.tweet_sentiment(RC.decode_records(read_table(spark, src, "topic_messages"), on_malformed="drop"), lex)
    assert first.count() < again.count()
    assert _rows(again) == _rows(expected)


def test_running_state_totals_survive_restart(spark, landing, scratch):
    src, dst = landing
    work = os.path.join(scratch, "work")
    _land(src, dst, "topic_messages", 4, 0, 2)
    jobs.stream_state_emotion(spark, dst, work_dir=work, max_files_per_trigger=1)
    _land(src, dst, "topic_messages", 4, 2, 4)
    totals = jobs.stream_state_emotion(spark, dst, work_dir=work, max_files_per_trigger=1)
    lex = lexicon_from_tables(spark, src)
    decoded = RC.decode_records(read_table(spark, src, "topic_messages"), on_malformed="drop")
    assert _rows(totals) == _rows(A.state_emotion(S.tweet_emotion(decoded, lex)))


def test_hashtag_counts_across_batches(spark, landing, scratch):
    src, dst = landing
    _land(src, dst, "topic_messages", 3)
    got = jobs.stream_hashtag_counts(spark, dst, work_dir=os.path.join(scratch, "w"), max_files_per_trigger=1)
    decoded = RC.decode_records(read_table(spark, src, "topic_messages"), on_malformed="drop")
    expected = Counter(t for r in decoded.select("hashtags").collect() for t in r.hashtags)
    assert {r.hashtag: r.tweets for r in got.collect()} == dict(expected)


def test_stream_tweets_restart_neither_loses_nor_repeats(spark, landing, scratch):
    src, dst = landing
    work = os.path.join(scratch, "work")
    _land(src, dst, "status_feed", 3, 0, 1)
    jobs.stream_tweets(spark, dst, work_dir=work, max_files_per_trigger=1)
    _land(src, dst, "status_feed", 3, 1, 3)
    got = jobs.stream_tweets(spark, dst, work_dir=work, max_files_per_trigger=1)
    expected = FL.track_filter(IN.status_ingest(read_table(spark, src, "status_feed")), read_table(spark, src, "track_terms"))
    assert _rows(got) == _rows(expected)


def test_buffered_equals_unbuffered(spark, landing, scratch):
    src, dst = landing
    _land(src, dst, "status_feed", 2)
    on = jobs.stream_buffered(spark, dst, buffering=True, work_dir=os.path.join(scratch, "on"), max_files_per_trigger=1)
    off = jobs.stream_buffered(spark, dst, buffering=False, work_dir=os.path.join(scratch, "off"), max_files_per_trigger=1)
    assert _rows(on) == _rows(off)
    assert on.count() == FL.drop_retweets(IN.status_ingest(read_table(spark, src, "status_feed"))).filter("text IS NOT NULL").count()


def test_quarantine_and_tweets_add_up(spark, landing, scratch):
    src, dst = landing
    _land(src, dst, "topic_messages", 2)
    work = os.path.join(scratch, "w")
    quarantine = jobs.stream_decode_quarantine(spark, dst, work_dir=work, max_files_per_trigger=1)
    tweets = spark.read.parquet(f"{work}/tweets")
    assert quarantine.count() + tweets.count() == read_table(spark, src, "topic_messages").count()


def test_live_job_options_do_not_change_records(spark, landing, scratch):
    src, dst = landing
    _land(src, dst, "status_feed", 2)
    plain = jobs.live_sentiment_job(spark, dst, print_records=False, work_dir=os.path.join(scratch, "a"), max_files_per_trigger=1)
    full_dir = os.path.join(scratch, "b")
    full = jobs.live_sentiment_job(spark, dst, buffering=True, index=True, archive=True, print_records=False,
                                   work_dir=full_dir, max_files_per_trigger=1)
    assert _rows(plain) == _rows(full)
    published = spark.read.parquet(f"{full_dir}/topics/tweets-scored").select("key", "value")
    assert _rows(published) == _rows(full)
    lex = lexicon_from_tables(spark, src)
    tweets = FL.drop_retweets(FL.track_filter(IN.status_ingest(read_table(spark, src, "status_feed")), read_table(spark, src, "track_terms")))
    expected = RC.scored_records(S.tweet_sentiment(RC.decode_records(RC.encode_records(tweets), on_malformed="drop"), lex))
    assert _rows(full) == _rows(expected)


def test_stream_index_keeps_newest_by_message_order(spark, scratch):
    import datetime as dt

    from moodflow.schemas import TOPIC_RECORD

    dst = os.path.join(scratch, "landing")
    os.makedirs(dst)
    t0 = dt.datetime(2026, 1, 1)
    # Made-up topic records: the newer message for id 1 lands in the first file, an older one later.
    newer = [("1", '{"id": "1", "v": "new"}', "tweets-in", 0, 5, t0 + dt.timedelta(hours=1))]
    older = [("1", '{"id": 1, "v": "old"}', "tweets-in", 0, 1, t0), ("2", "[2]", "tweets-in", 0, 2, t0)]
    spark.createDataFrame(newer, TOPIC_RECORD).write.parquet(f"{dst}/topic_messages-0.parquet")
    spark.createDataFrame(older, TOPIC_RECORD).write.parquet(f"{dst}/topic_messages-1.parquet")
    got = jobs.stream_index_upsert(spark, dst, work_dir=os.path.join(scratch, "w"), max_files_per_trigger=1).collect()
    assert [(r.id, r.doc) for r in got] == [("1", '{"id": "1", "v": "new"}')]


def test_bounded_processing_time_run_stops(spark, landing, scratch):
    src, dst = landing
    _land(src, dst, "topic_messages", 2)
    got = jobs.stream_microbatches(spark, dst, interval_s=1, timeout_s=60, work_dir=os.path.join(scratch, "w"), max_files_per_trigger=1)
    assert got.count() == read_table(spark, src, "topic_messages").count()
    assert got.select("batch").distinct().count() == 2


def test_stream_join_mode_totals_within_each_batch_only(spark, scratch):
    import datetime as dt
    import json

    from moodflow.schemas import LEXICON, TOPIC_RECORD
    from tests import fixtures as fx

    dst = os.path.join(scratch, "landing")
    os.makedirs(dst)
    spark.createDataFrame(fx.LEXICON_ROWS, LEXICON).write.parquet(f"{dst}/sentiment_lexicon.parquet")
    # Made-up topic records: tweet 7 says "good" once in each of two files; tweet 8 twice in one file.
    t0 = dt.datetime(2026, 1, 1)

    def rec(i, offset, text):
        value = json.dumps({"id": i, "text": text, "hashtags": [], "retweet": False, "countryCode": "", "stateCode": "", "city": ""})
        return (i, value, "tweets-in", 0, offset, t0)

    first = [rec("7", 0, "good"), rec("8", 1, "good"), rec("8", 2, "bad good")]
    spark.createDataFrame(first, TOPIC_RECORD).coalesce(1).write.parquet(f"{dst}/topic_messages-0.parquet")
    spark.createDataFrame([rec("7", 3, "good")], TOPIC_RECORD).coalesce(1).write.parquet(f"{dst}/topic_messages-1.parquet")
    got = jobs.stream_sentiment_join(spark, dst, work_dir=os.path.join(scratch, "w"), max_files_per_trigger=1)
    assert sorted((r.id, r.sentiment) for r in got.collect()) == [("7", 3), ("7", 3), ("8", 3), ("8", 3)]
