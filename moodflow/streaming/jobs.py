"""Streaming jobs over the service's tables.

Each job reads its input as a stream (the files of a table landed under ``root``, so new files
become new micro-batches, or the stream passed as ``source``, such as a Kafka topic), runs until
the available input is processed (or for a bounded time), and returns what its sink committed,
read back as a batch DataFrame. Every job writes into a fresh
folder under the session's shared checkpoint folder unless ``work_dir`` names one; rerunning a job
with the same ``work_dir`` resumes from its checkpoint without losing or repeating output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.lexicon import Lexicon
from moodflow.operators import aggregates as A
from moodflow.operators import filters as FL
from moodflow.operators import ingest as IN
from moodflow.operators import rankings as R
from moodflow.operators import records as RC
from moodflow.operators import scoring as S
from moodflow.plans import report as RP
from moodflow.schemas import STATUS, TOPIC_RECORD, TWEET
from moodflow.sources import archive as ARC
from moodflow.sources import topic as TP
from moodflow.sources.index import ELASTICSEARCH, EsIndex, document_ids, latest_per_key
from moodflow.sources.lexicon import lexicon_from_tables
from moodflow.sources.storage import Fs, new_work_dir
from moodflow.sources.tables import read_table, stream_table
from moodflow.streaming.runner import (
    DEFAULT_INTERVAL_S,
    DEFAULT_TIMEOUT_S,
    batch_dir_writer,
    read_batches,
    read_file_sink,
    read_latest_batch,
    run_available,
    run_bounded,
    run_through,
    run_together,
)

SCORED_TWEET = T.StructType(TWEET.fields + [T.StructField("sentiment", T.IntegerType())])
JOIN_SCORED_TWEET = T.StructType(TWEET.fields + [T.StructField("sentiment", T.LongType())])
STATE_TOTALS = T.StructType([
    T.StructField("stateCode", T.StringType()),
    T.StructField("tweets", T.LongType()),
    T.StructField("sentiment", T.LongType()),
    T.StructField("passion", T.LongType()),
])
LEADERBOARD = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("stateCode", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
])
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
RECORD = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def _newest(spark: SparkSession, path: str, schema: str, key: str, order: list[str]) -> DataFrame:
    """Of the rows that all micro-batches stored under ``path``, each key's greatest in ``order``, without those columns."""
    rows = read_batches(spark, path, schema)
    return latest_per_key(rows, key, order, [c for c in rows.columns if c not in (*order, "batch")])


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return (work_dir or new_work_dir(spark, name)).rstrip("/")


def topic_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                 source: DataFrame | None = None) -> DataFrame:
    """The input topic's records as a stream from the earliest record.

    ``source`` is a topic stream to use instead (such as ``stream_topic(spark, "kafka://…", name)``);
    by default the files of ``topic_messages`` landed under ``root`` are read.
    Stream jobs reading the topic take the same ``source`` argument.
    """
    if source is not None:
        return source
    return stream_table(spark, root, "topic_messages", max_files_per_trigger)


def status_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                  source: DataFrame | None = None) -> DataFrame:
    """Live-feed statuses as a stream, in arrival order: ``source`` if given, else the files of
    ``status_feed`` landed under ``root``."""
    if source is not None:
        return source
    return stream_table(spark, root, "status_feed", max_files_per_trigger)


def _by_batch(spark: SparkSession, stream: DataFrame, w: str, schema: T.StructType,
              transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a batch operation to each micro-batch, so that it may join and aggregate within it."""
    writer = stream.writeStream.foreachBatch(batch_dir_writer(f"{w}/out", transform=lambda batch, _: transform(batch)))
    run_available(writer, f"{w}/checkpoint")
    return read_batches(spark, f"{w}/out", schema).drop("batch")


def _to_files(spark: SparkSession, df: DataFrame, w: str, schema: T.StructType) -> DataFrame:
    run_available(df.writeStream.format("parquet").option("path", f"{w}/out"), f"{w}/checkpoint")
    return read_file_sink(spark, f"{w}/out", schema)


# ---- sources ------------------------------------------------------------------------------------

def topic_scan(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Consume the input topic from its start; every record once, key and value as stored."""
    w = _work(spark, "topic-scan", work_dir)
    return _to_files(spark, topic_stream(spark, root, max_files_per_trigger, source), w, TOPIC_RECORD)


def stream_tweets(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Landed statuses as typed tweets, kept by the tracked terms; late rows are processed like any other."""
    w = _work(spark, "stream-tweets", work_dir)
    statuses = status_stream(spark, root, max_files_per_trigger, source)
    terms = read_table(spark, root, "track_terms")
    return _by_batch(spark, statuses, w, TWEET, lambda batch: FL.track_filter(IN.status_ingest(batch), terms))


def stream_tracked_tweets(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Tracked, original tweets from the feed with their lookup-mode sentiment."""
    w = _work(spark, "stream-tracked", work_dir)
    lex = lexicon_from_tables(spark, root)
    terms = read_table(spark, root, "track_terms")
    statuses = status_stream(spark, root, max_files_per_trigger, source)
    return _by_batch(spark, statuses, w, SCORED_TWEET, lambda batch: S.tweet_sentiment(
        FL.track_filter(FL.drop_retweets(IN.status_ingest(batch)), terms), lex))


# ---- scoring streams ---------------------------------------------------------------------------

def _decoded_topic(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None,
    source: DataFrame | None = None,
) -> DataFrame:
    return RC.decode_records(topic_stream(spark, root, max_files_per_trigger, source), "value", on_malformed="drop")


def stream_sentiment(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Score the input topic in lookup mode: one scored tweet per decoded message, no state."""
    w = _work(spark, "stream-sentiment", work_dir)
    lex = lexicon_from_tables(spark, root)
    tweets = _decoded_topic(spark, root, max_files_per_trigger, source)
    return _by_batch(spark, tweets, w, SCORED_TWEET, lambda batch: S.tweet_sentiment(batch, lex))


def stream_sentiment_join(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join-mode scoring per micro-batch: ids are totalled within a batch, never across batches."""
    w = _work(spark, "stream-sentiment-join", work_dir)
    lex = lexicon_from_tables(spark, root)

    def score(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds both the per-id totals and the rows joined back: read it from the source once.
        rows = batch.persist()
        try:
            S.sentiment_by_join(rows, lex).write.mode("overwrite").parquet(f"{w}/out/batch={batch_id}")
        finally:
            rows.unpersist()

    writer = _decoded_topic(spark, root, max_files_per_trigger, source).writeStream.foreachBatch(score)
    run_available(writer, f"{w}/checkpoint")
    return read_batches(spark, f"{w}/out", JOIN_SCORED_TWEET).drop("batch")


def _running_state_totals(spark: SparkSession, root: str, max_files_per_trigger: int | None, source: DataFrame | None,
                          lexicon: Lexicon | None) -> DataFrame:
    lex = lexicon or lexicon_from_tables(spark, root)
    return A.emotion_totals_of_texts(_decoded_topic(spark, root, max_files_per_trigger, source), lex, ["stateCode"])


def stream_state_emotion(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Running tweets, sentiment and passion totals per state, kept in the checkpointed state store.

    ``lexicon``, by default the ``sentiment_lexicon`` table, may be of any size.
    """
    w = _work(spark, "stream-state-emotion", work_dir)
    totals = _running_state_totals(spark, root, max_files_per_trigger, source, lexicon)
    writer = totals.writeStream.outputMode("complete").foreachBatch(batch_dir_writer(f"{w}/snapshots"))
    run_available(writer, f"{w}/checkpoint")
    return read_latest_batch(spark, f"{w}/snapshots", STATE_TOTALS)


def stream_state_leaderboard(spark: SparkSession, root: str, n: int = 55, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None, source: DataFrame | None = None,
                             lexicon: Lexicon | None = None) -> DataFrame:
    """The n states with the highest mean sentiment, re-ranked after every micro-batch, with a lexicon of any size."""
    w = _work(spark, "stream-leaderboard", work_dir)
    totals = _running_state_totals(spark, root, max_files_per_trigger, source, lexicon)

    def rank(batch: DataFrame, batch_id: int) -> DataFrame:
        means = batch.withColumn("sentiment_score", F.col("sentiment").cast("double") / F.col("tweets"))
        return R.states_by_sentiment(means, n)

    writer = totals.writeStream.outputMode("complete").foreachBatch(batch_dir_writer(f"{w}/snapshots", transform=rank))
    run_available(writer, f"{w}/checkpoint")
    return read_latest_batch(spark, f"{w}/snapshots", LEADERBOARD)


def stream_hashtag_counts(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Running tweet counts per hashtag; each micro-batch writes only the counts it changed."""
    w = _work(spark, "stream-hashtags", work_dir)
    counts = (
        _decoded_topic(spark, root, max_files_per_trigger, source)
        .select(F.explode("hashtags").alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_dir_writer(f"{w}/counts")), f"{w}/checkpoint")
    return _newest(spark, f"{w}/counts", "hashtag string, tweets bigint", "hashtag", ["batch"])


# ---- records, index, archive -------------------------------------------------------------------

def stream_decode_quarantine(spark: SparkSession, root: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Decode the topic; decoded tweets go to the tweet output, every other message to the quarantine."""
    w = _work(spark, "stream-quarantine", work_dir)
    t, reason = RC.decode_outcome("value")

    def split(batch: DataFrame, batch_id: int) -> None:
        judged = batch.select(
            "topic", "partition", "offset", "key", "value", t.alias("_t"), reason.alias("reason")
        ).persist()
        try:
            decoded = judged.filter(F.col("reason").isNull()).select("_t.*")
            decoded.write.mode("overwrite").parquet(f"{w}/tweets/batch={batch_id}")
            rejected = judged.filter(F.col("reason").isNotNull()).drop("_t")
            rejected.write.mode("overwrite").parquet(f"{w}/quarantine/batch={batch_id}")
        finally:
            judged.unpersist()

    records = topic_stream(spark, root, max_files_per_trigger, source)
    run_available(records.writeStream.foreachBatch(split), f"{w}/checkpoint")
    return read_batches(spark, f"{w}/quarantine", QUARANTINE).drop("batch")


def stream_index_upsert(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Index raw topic JSON by its id field, per micro-batch, in a stream index of its own."""
    w = _work(spark, "stream-index", work_dir)
    order = ["timestamp", "partition", "offset"]

    def newest(batch: DataFrame, batch_id: int) -> DataFrame:
        docs = document_ids(batch).filter(F.col("id").isNotNull()).withColumnRenamed("value", "doc")
        return latest_per_key(docs, "id", order, ["id", "doc", *order])

    records = topic_stream(spark, root, max_files_per_trigger, source)
    run_available(records.writeStream.foreachBatch(batch_dir_writer(f"{w}/index", transform=newest)), f"{w}/checkpoint")
    return _newest(spark, f"{w}/index", "id string, doc string, timestamp timestamp, partition int, offset bigint", "id", order)


def stream_archive(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Save every non-null topic value as a text line, one archive directory per micro-batch."""
    w = _work(spark, "stream-archive", work_dir)

    def save(batch: DataFrame, batch_id: int) -> None:
        values = batch.filter(F.col("value").isNotNull())
        ARC.write_archive_batch(values, f"{w}/archive", f"batch={batch_id}", line_col="value")

    records = topic_stream(spark, root, max_files_per_trigger, source)
    run_available(records.writeStream.foreachBatch(save), f"{w}/checkpoint")
    return ARC.read_archive_dir(spark, f"{w}/archive", ARC.END).select("line")


# ---- buffering through the input topic -----------------------------------------------------------

def _encoded_originals(statuses: DataFrame, terms: DataFrame | None) -> DataFrame:
    """Original tweets as records (key, value, received_at), kept by ``terms`` if given."""
    tweets = FL.drop_retweets(IN.status_ingest(statuses, keep=["received_at"]))
    if terms is not None:
        tweets = FL.track_filter(tweets, terms)
    return RC.encode_records(tweets, keep=["received_at"])


def _in_order(records: DataFrame) -> DataFrame:
    """Records dealt by key, those of a key in order of arrival, which is also their time in the topic."""
    return records.repartition("key").sortWithinPartitions("received_at").withColumnRenamed("received_at", "timestamp")


def stream_buffered(spark: SparkSession, root: str, buffering: bool = True, work_dir: str | None = None,
                    max_files_per_trigger: int | None = None, source: DataFrame | None = None,
                    topic_location: str | None = None, topic_options: dict | None = None) -> DataFrame:
    """Publish original tweets keyed by id to the input topic, then consume and decode them in a second query.

    ``topic_location`` names where the input topic lives: ``kafka://host:port``, with ``topic_options`` for
    the connector, or a folder, by default one under the job's folder.
    """
    w = _work(spark, "stream-buffered", work_dir)
    encoded = _encoded_originals(status_stream(spark, root, max_files_per_trigger, source), None)
    if buffering:
        topics = topic_location or f"{w}/topics"
        publisher = encoded.writeStream.foreachBatch(
            lambda b, i: TP.publish(_in_order(b), topics, "tweets-in", i, topic_options))
        run_available(publisher, f"{w}/checkpoint-publish")
        consumed = TP.stream_topic(spark, topics, "tweets-in", max_files_per_trigger, topic_options)
    else:
        consumed = encoded
    decoded = RC.decode_records(consumed, "value", on_malformed="drop")
    run_available(decoded.writeStream.format("parquet").option("path", f"{w}/out"), f"{w}/checkpoint-consume")
    return read_file_sink(spark, f"{w}/out", TWEET)


# ---- preview, bounded runs ------------------------------------------------------------------------

def _preview_writer(out: str, n: int):
    def show(batch: DataFrame, batch_id: int) -> None:
        first = batch.limit(n).persist()
        try:
            first.show(n, truncate=False)
            first.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        finally:
            first.unpersist()

    return show


def stream_preview(spark: SparkSession, root: str, n: int = 10, scored: bool = False, work_dir: str | None = None,
                   max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Print each micro-batch: its first ``n`` tweets, or (``scored``) every scored record.

    Returns what was shown: the previewed tweets, or the scored records, with their batch id.
    """
    w = _work(spark, "stream-preview", work_dir)
    tweets = IN.status_ingest(status_stream(spark, root, max_files_per_trigger, source))
    if not scored:
        run_available(tweets.writeStream.foreachBatch(_preview_writer(f"{w}/shown", n)), f"{w}/checkpoint")
        return read_batches(spark, f"{w}/shown", TWEET)
    lex = lexicon_from_tables(spark, root)
    records = RC.scored_records(S.tweet_sentiment(FL.drop_retweets(tweets), lex))

    def print_all(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{w}/shown/batch={batch_id}")
        _print_records(batch)

    run_available(records.writeStream.foreachBatch(print_all), f"{w}/checkpoint")
    return read_batches(spark, f"{w}/shown", RECORD)


def _print_records(records: DataFrame) -> None:
    """Print every (key, value) record on the executors that hold it; nothing is collected.

    The printing function is defined here, not at module level, so it travels with the task and
    the executors need no copy of this package to run it.
    """

    def show_partition(rows) -> None:
        for r in rows:
            print((r["key"], r["value"]))

    records.foreachPartition(show_partition)


def feed_preview(spark: SparkSession, root: str, n: int = 10, work_dir: str | None = None,
                 max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Stream the live feed untracked and print the first ``n`` statuses of every micro-batch."""
    w = _work(spark, "feed-preview", work_dir)
    statuses = status_stream(spark, root, max_files_per_trigger, source)
    run_available(statuses.writeStream.foreachBatch(_preview_writer(f"{w}/shown", n)), f"{w}/checkpoint")
    return read_batches(spark, f"{w}/shown", STATUS)


def stream_microbatches(
    spark: SparkSession,
    root: str,
    interval_s: float = DEFAULT_INTERVAL_S,
    timeout_s: float = DEFAULT_TIMEOUT_S,
    stop_when_idle: bool = False,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Consume the topic in processing-time micro-batches for a bounded time; records with their batch id."""
    w = _work(spark, "stream-microbatches", work_dir)
    records = topic_stream(spark, root, max_files_per_trigger, source)
    writer = records.writeStream.foreachBatch(batch_dir_writer(f"{w}/out"))
    run_bounded(writer, f"{w}/checkpoint", interval_s, timeout_s, stop_when_idle)
    return read_batches(spark, f"{w}/out", TOPIC_RECORD)


# ---- the whole live job ------------------------------------------------------------------------------

#: Of deliveries of a tweet that arrived at the same time, the live index keeps the greatest in these fields.
TIE_BREAKS = ["text", "hashtags", "countryCode", "stateCode", "city"]


def _live_index(spark: SparkSession, w: str) -> DataFrame:
    """The live job's index in its folder, (id, doc): of each tweet the delivery that arrived last."""
    schema = f"id string, doc string, _at timestamp, _t {TWEET.simpleString()}"
    rows = read_batches(spark, f"{w}/index", schema)
    return latest_per_key(rows, "id", ["_at", *(f"_t.{c}" for c in TIE_BREAKS)], ["id", "doc"])


def live_sentiment_job(
    spark: SparkSession,
    root: str,
    buffering: bool = False,
    index: bool = False,
    archive: bool = False,
    print_records: bool = True,
    lexicon: Lexicon | None = None,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
    topic_location: str | None = None,
    mode: str = "lookup",
    interval_s: float | None = None,
    timeout_s: float = DEFAULT_TIMEOUT_S,
    index_location: str | None = None,
    topic_options: dict | None = None,
    index_options: dict | None = None,
) -> DataFrame:
    """Track, drop retweets, optionally buffer through the input topic, index and archive the raw
    records, score in ``mode`` (ids totalled within a micro-batch) and publish/print the scored records.

    Without ``interval_s`` the job processes what has arrived and ends. With it, the job stays live
    for ``timeout_s`` seconds in micro-batches of that interval. Either way, publishing and consuming
    go on side by side. A later run with the same ``work_dir`` goes on where it stopped.

    ``source`` replaces the landed status files with another status stream. ``topic_location``
    (``kafka://host:port`` or a folder) holds the input and output topics when buffering, and
    ``index_location`` (``es://host:port/index``) the index; by default both are kept in the job's
    folder. ``topic_options`` and ``index_options`` go to the connectors. An external index keeps the
    delivery of a tweet that was sent last. Returns every scored record (key = id, value = tweet
    JSON with ``sentiment`` as a string).
    """
    w = _work(spark, "live-job", work_dir)
    lex = lexicon or lexicon_from_tables(spark, root)
    statuses = status_stream(spark, root, max_files_per_trigger, source)
    terms = read_table(spark, root, "track_terms")
    writers = {}
    topics = topic_location or f"{w}/topics"
    if buffering:
        writers[f"{w}/checkpoint-publish"] = statuses.writeStream.foreachBatch(
            lambda b, i: TP.publish(_in_order(_encoded_originals(b, terms)), topics, "tweets-in", i, topic_options))
        consumed = TP.stream_topic(spark, topics, "tweets-in", max_files_per_trigger, topic_options)
        consumed = consumed.selectExpr("key", "value", "timestamp _at")
    else:
        consumed = statuses
    if index_location and not index_location.startswith(ELASTICSEARCH):
        raise ValueError(f"an external index is given as {ELASTICSEARCH}host:port/index, not {index_location}")
    if archive:
        Fs(spark, f"{w}/archive").mkdirs()

    def process(batch: DataFrame, batch_id: int) -> None:
        if not buffering:
            batch = _encoded_originals(batch, terms).selectExpr("key", "value", "received_at _at")
        batch = batch.persist()
        try:
            if index:
                docs = document_ids(batch).filter(F.col("id").isNotNull())
                docs = docs.select("id", F.col("value").alias("doc"), "_at", F.from_json("value", TWEET).alias("_t"))
                if index_location:
                    EsIndex(spark, index_location, index_options).upsert(docs.select("_t.*", "_at"), ["_at", *TIE_BREAKS])
                else:
                    docs.write.mode("overwrite").parquet(f"{w}/index/batch={batch_id}")
            if archive:
                values = batch.filter(F.col("value").isNotNull())
                ARC.write_archive_batch(values, f"{w}/archive", f"batch={batch_id}", line_col="value")
            scored = RC.scored_records(S.score_tweets(RC.decode_records(batch, "value", on_malformed="drop"), lex, mode))
            scored.write.mode("overwrite").parquet(f"{w}/out/batch={batch_id}")
            written = spark.read.parquet(f"{w}/out/batch={batch_id}")
            if buffering:
                TP.publish(written, topics, "tweets-scored", batch_id, topic_options)
            if print_records:
                _print_records(written)
        finally:
            batch.unpersist()

    writers[f"{w}/checkpoint"] = consumed.writeStream.foreachBatch(process)
    if interval_s is None and buffering:
        (publishing, publisher), (consuming, consumer) = writers.items()
        run_through(publisher, publishing, consumer, consuming)
    elif interval_s is None:
        run_available(writers[f"{w}/checkpoint"], f"{w}/checkpoint")
    else:
        run_together(writers, interval_s, timeout_s)
    return read_batches(spark, f"{w}/out", RECORD).drop("batch")


def live_sinks(spark: SparkSession, root: str, work_dir: str | None = None, lexicon: Lexicon | None = None,
               **options) -> DataFrame:
    """Run the live job with buffering, index and archive on; what its four sinks hold, as (sink, key, value).

    ``lexicon`` is the ``checked_lexicon`` table by default; ``options`` go to :func:`live_sentiment_job`.
    """
    w = _work(spark, "live-sinks", work_dir)
    lex = lexicon or lexicon_from_tables(spark, root, name="checked_lexicon")
    live_sentiment_job(spark, root, buffering=True, index=True, archive=True, lexicon=lex, work_dir=w, **options)
    topics, topic_options = options.get("topic_location") or f"{w}/topics", options.get("topic_options")
    if options.get("index_location"):
        docs = EsIndex(spark, options["index_location"], options.get("index_options")).read()
        docs = RC.encode_records(docs)
    else:
        docs = _live_index(spark, w).toDF("key", "value")
    sinks = {
        "input_topic": TP.read_topic(spark, topics, "tweets-in", topic_options),
        "archive": ARC.read_archive_dir(spark, f"{w}/archive", ARC.END).selectExpr("cast(null as string) key", "line value"),
        "index": docs,
        "output_topic": TP.read_topic(spark, topics, "tweets-scored", topic_options),
    }
    held = [rows.select(F.lit(sink).alias("sink"), "key", "value") for sink, rows in sinks.items()]
    return held[0].unionByName(held[1]).unionByName(held[2]).unionByName(held[3])


def live_archive_report(spark: SparkSession, root: str, mode: str = "join", work_dir: str | None = None,
                        lexicon: Lexicon | None = None, **options) -> DataFrame:
    """Run the live job with its archive on, then the batch report over the directories that it saved.

    ``lexicon`` is the ``checked_lexicon`` table by default (``load_lexicon`` reads a word-list file).
    """
    w = _work(spark, "live-report", work_dir)
    lex = lexicon or lexicon_from_tables(spark, root, name="checked_lexicon")
    live_sentiment_job(spark, root, archive=True, lexicon=lex, work_dir=w, **options)
    return RP.sentiment_report(ARC.archive_tweets_from_dirs(spark, f"{w}/archive", "drop", ARC.END), lex, mode)


def stream_hourly_sentiment(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Tweets, sentiment and passion per hour of arrival over the live feed, in lookup mode.

    A status counts in its own hour however late it comes: the hour's row is then written anew. The
    state has one row an hour, so no watermark is needed to bound it.
    """
    w = _work(spark, "stream-hourly", work_dir)
    lex = lexicon or lexicon_from_tables(spark, root, name="checked_lexicon")
    tweets = IN.status_ingest(status_stream(spark, root, max_files_per_trigger, source), keep=["received_at"])
    hours = A.emotion_totals_of_texts(tweets.withColumn("hour", A.hour_of("received_at")), lex, ["hour"])
    run_available(hours.writeStream.outputMode("update").foreachBatch(batch_dir_writer(f"{w}/hours")), f"{w}/checkpoint")
    last = _newest(spark, f"{w}/hours", "hour timestamp, tweets bigint, sentiment bigint, passion bigint", "hour", ["batch"])
    return last.selectExpr("*", "sentiment / tweets sentiment_score", "passion / tweets passion_score")
