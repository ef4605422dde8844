"""The batch report equals its five rankings; backfills, rescoring and the archive round-trip."""

import os
from collections import Counter

from pyspark.sql import functions as F

from moodflow.operators import records as RC
from moodflow.plans import jobs
from moodflow.sources import archive as ARC
from moodflow.sources.index import IndexStore
from moodflow.sources.tables import read_table
from moodflow.streaming import jobs as streams
from tests.conftest import data_dir


def _section(report, name, key):
    return [(r.position, r[key], r.value) for r in report.filter(F.col("section") == name).orderBy("position").collect()]


def test_report_sections_equal_the_rankings(spark, scratch):
    root = data_dir("sf0.01")
    report = jobs.sentiment_report(spark, root)
    assert _section(report, "most_passionate", "id") == [(r.position, r.id, float(r.passion)) for r in jobs.most_passionate(spark, root).collect()]
    assert _section(report, "most_positive", "id") == [(r.position, r.id, float(r.sentiment)) for r in jobs.most_positive(spark, root).collect()]
    assert _section(report, "most_negative", "id") == [(r.position, r.id, float(r.sentiment)) for r in jobs.most_negative(spark, root).collect()]
    assert _section(report, "states_by_passion", "stateCode") == [
        (r.position, r.stateCode, r.passion_score) for r in jobs.states_by_passion(spark, root).collect()
    ]
    assert _section(report, "states_by_sentiment", "stateCode") == [
        (r.position, r.stateCode, r.sentiment_score) for r in jobs.states_by_sentiment(spark, root).collect()
    ]
    lookup = jobs.sentiment_report(spark, root, mode="lookup")
    assert _section(lookup, "most_positive", "id") == [
        (r.position, r.id, float(r.sentiment)) for r in jobs.most_positive_lookup(spark, root).collect()
    ]
    index_root = os.path.join(scratch, "index")
    indexed = jobs.sentiment_report(spark, root, indexing=True, index_location=index_root)
    assert Counter(map(tuple, indexed.collect())) == Counter(map(tuple, report.collect()))
    docs = IndexStore(spark, index_root).read()
    assert docs.count() == jobs.archive_tweets(spark, root).select("id").distinct().count()


def _rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_backfilled_lines_decode_to_the_kept_rows(spark, scratch):
    root = data_dir("sf0.01")
    lines = jobs.raw_payload_backfill(spark, root, archive_root=os.path.join(scratch, "archive"))
    kept = jobs.FL.drop_retweets(jobs.raw_json_ingest(spark, root))
    assert _rows(ARC.archive_scan(lines)) == _rows(kept)


def test_rescore_publishes_the_scored_records(spark, scratch):
    root = data_dir("sf0.01")
    published = jobs.topic_rescore(spark, root, topic_location=os.path.join(scratch, "topics"))
    assert Counter(map(tuple, published.collect())) == Counter(map(tuple, jobs.scored_records(spark, root).collect()))


def test_archive_written_by_the_stream_decodes_like_the_topic(spark, scratch):
    root = data_dir("sf0.01")
    lines = streams.stream_archive(spark, root, work_dir=os.path.join(scratch, "w"))
    from_archive = ARC.archive_scan(lines, on_malformed="drop")
    from_topic = RC.decode_records(read_table(spark, root, "topic_messages"), on_malformed="drop")

    def rows(df):
        return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())

    assert rows(from_archive) == rows(from_topic)


def test_keyed_and_value_sinks(spark, scratch):
    root = data_dir("sf0.01")
    encoded = Counter(map(tuple, jobs.encode_records(spark, root).collect()))
    keyed = jobs.topic_keyed_sink(spark, root, topic_location=os.path.join(scratch, "k"))
    assert Counter(map(tuple, keyed.collect())) == encoded
    values = jobs.topic_value_sink(spark, root, topic_location=os.path.join(scratch, "v"))
    assert values.filter("key IS NOT NULL").count() == 0
    assert Counter(r.value for r in values.collect()) == Counter(v for _, v in encoded.elements())
