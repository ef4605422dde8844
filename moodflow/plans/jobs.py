"""Batch jobs over the service's tables.

Each job takes a SparkSession and the folder ``root`` that holds the tables (``status_feed``,
``api_payloads``, ``topic_messages``, ``tweet_archive``, ``tweet_index``, ``sentiment_lexicon``,
``track_terms``, one Parquet each) and returns a DataFrame. Jobs that publish or index write into a
fresh folder under the session's shared checkpoint folder, or to the location given, and return what
they read back.

Jobs that score archived tweets take the same ``inputs``: ``archive``, a folder (or a glob of folders)
of JSON lines to read instead of ``tweet_archive``, with ``line_sep`` if values don't end with lines;
``lexicon_file``, a file of word and score to use instead of ``sentiment_lexicon``; and
``on_malformed``, 'fail' to stop at a line that is not JSON instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions import json as DC
from moodflow.lexicon import Lexicon
from moodflow.schemas import TWEET_COLUMNS
from moodflow.operators import aggregates as A
from moodflow.operators import archive as AR
from moodflow.operators import filters as FL
from moodflow.operators import ingest as IN
from moodflow.operators import lexicon_reports as LR
from moodflow.operators import rankings as R
from moodflow.operators import records as RC
from moodflow.operators import scoring as S
from moodflow.operators import upkeep as U
from moodflow.plans import report as RP
from moodflow.sources import archive as ARC
from moodflow.sources import topic as T
from moodflow.sources.index import IndexStore, index_query_scan as _index_query, open_index
from moodflow.sources.lexicon import lexicon_from_tables, load_lexicon
from moodflow.sources.storage import new_work_dir
from moodflow.sources.tables import read_table


# ---- inputs -------------------------------------------------------------------------------------

def archive_tweets(spark: SparkSession, root: str, archive: str | None = None, line_sep: str | None = None,
                   on_malformed: str = "drop", lexicon_file: str | None = None) -> DataFrame:
    """The archive's lines decoded into tweets: those of ``tweet_archive``, or of the files under ``archive``."""
    if archive is not None:
        return ARC.archive_tweets_from_dirs(spark, archive, on_malformed, line_sep)
    return ARC.archive_scan(read_table(spark, root, "tweet_archive"), on_malformed)


def archive_tweets_with_lines(spark: SparkSession, root: str) -> DataFrame:
    """Decoded archive tweets with the batch_time and line each came from (malformed lines dropped)."""
    return ARC.decode_lines(read_table(spark, root, "tweet_archive"), "drop", keep=["batch_time", "line"])


def lexicon(spark: SparkSession, root: str, lexicon_file: str | None = None, **_) -> Lexicon:
    """The validated ``sentiment_lexicon`` of ``root`` (reused while its files are unchanged), or that of a file."""
    return load_lexicon(spark, lexicon_file) if lexicon_file else lexicon_from_tables(spark, root)


def feed_tweets(spark: SparkSession, root: str) -> DataFrame:
    """``status_feed`` ingested into tweets."""
    return IN.status_ingest(read_table(spark, root, "status_feed"))


def topic_tweets(spark: SparkSession, root: str, on_malformed: str = "drop") -> DataFrame:
    """The input topic's values (``topic_messages``) decoded into tweets."""
    return RC.decode_records(read_table(spark, root, "topic_messages"), "value", on_malformed)


def archive_emotion(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Archived tweets with lookup sentiment, passion and count."""
    return S.tweet_emotion(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


# ---- sources ------------------------------------------------------------------------------------

def archive_scan(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Every archive line that decodes into a tweet (malformed lines dropped), repeats kept."""
    return archive_tweets(spark, root, **inputs)


def lexicon_scan(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """The lexicon's entries as stored, after validation (a NULL score or a repeated word fails)."""
    return lexicon(spark, root, **inputs).table


def topic_scan_batch(spark: SparkSession, root: str) -> DataFrame:
    """The input topic's records as stored, read as a batch."""
    return read_table(spark, root, "topic_messages")


# ---- ingest, filters, records ---------------------------------------------------------------

def status_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Live-feed statuses as typed tweets; statuses without a place are dropped."""
    return feed_tweets(spark, root)


def raw_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw API JSON posts as typed tweets; posts of the wrong shape and malformed JSON are dropped."""
    return IN.raw_json_ingest(read_table(spark, root, "api_payloads"), on_malformed="drop")


def raw_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The raw API payloads raw ingest drops, with the reason."""
    return IN.raw_json_rejects(read_table(spark, root, "api_payloads"))


def place_city_state(spark: SparkSession, root: str) -> DataFrame:
    """City and state code of every status with a place."""
    return IN.place_city_state(read_table(spark, root, "status_feed"))


def hashtag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each status's hashtags as a sorted set of distinct texts."""
    return IN.hashtag_sets(read_table(spark, root, "status_feed"))


def drop_retweets(spark: SparkSession, root: str) -> DataFrame:
    """Ingested feed tweets without retweets, as they go to every sink."""
    return FL.drop_retweets(feed_tweets(spark, root))


def track_filter(spark: SparkSession, root: str) -> DataFrame:
    """Ingested feed tweets that mention a tracked keyword or keyword phrase."""
    return FL.track_filter(feed_tweets(spark, root), read_table(spark, root, "track_terms"))


def located_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Ingested feed tweets whose country, state and city are all known."""
    return FL.located_tweets(feed_tweets(spark, root))


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Original feed tweets as keyed messages: the id and the seven-field tweet JSON."""
    return RC.encode_records(FL.drop_retweets(feed_tweets(spark, root)))


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """The input topic's values decoded into tweets; values of the wrong shape are dropped."""
    return topic_tweets(spark, root)


def scored_records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded topic tweets as keyed JSON with the lookup sentiment appended as a string."""
    return RC.scored_records(S.tweet_sentiment(topic_tweets(spark, root), lexicon(spark, root)))


def decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines that do not decode, with the reason, for review."""
    return RC.decode_rejects(read_table(spark, root, "tweet_archive")).select("batch_time", "line", "reason")


# ---- scoring ------------------------------------------------------------------------------------

def tweet_words(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Every archived tweet's word tokens with their positions."""
    return S.tweet_words(archive_tweets(spark, root, **inputs))


def tweet_sentiment(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Every archived tweet with its lookup-mode sentiment."""
    return S.tweet_sentiment(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


def tweet_passion(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Every archived tweet with its passion (sum of absolute word scores)."""
    return S.tweet_passion(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


def tweet_emotion(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Every archived tweet with sentiment, passion and a count of 1."""
    return archive_emotion(spark, root, **inputs)


def word_scores(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Every token occurrence of the archive that equals a lexicon word, with its score."""
    return S.word_scores(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


def sentiment_by_id(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Matched word scores totalled per tweet id (ids without a match give no row)."""
    return S.sentiment_by_id(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


def sentiment_by_join(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Join-mode scores: archived tweets whose id has a lexicon word, with the id's total."""
    return S.sentiment_by_join(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


def mode_mismatch(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Tweet ids whose join-mode score differs from their lookup scores, or that join mode drops."""
    return AR.mode_mismatch(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


# ---- aggregates ---------------------------------------------------------------------------------

def state_emotion(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Tweet count, total sentiment and total passion per state code over the archive."""
    return A.state_emotion(archive_emotion(spark, root, **inputs))


def state_mean_scores(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Mean sentiment and passion per tweet for each state code."""
    return A.state_mean_scores(state_emotion(spark, root, **inputs))


def country_emotion(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Tweet count, totals and means of sentiment and passion per country."""
    return A.country_emotion(archive_emotion(spark, root, **inputs))


def city_emotion(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Tweet count, totals and mean sentiment per country, state and city."""
    return A.city_emotion(archive_emotion(spark, root, **inputs))


def hashtag_sentiment(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Tweet count and mean sentiment per hashtag over the archive."""
    return A.hashtag_sentiment(tweet_sentiment(spark, root, **inputs))


def sentiment_distribution(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Archived tweets per sentiment value, with their total passion."""
    return A.sentiment_distribution(archive_emotion(spark, root, **inputs))


def state_sentiment_quantiles(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Approximate median and 90th percentile of sentiment per state."""
    return A.state_sentiment_quantiles(tweet_sentiment(spark, root, **inputs))


def approx_distinct_hashtags_by_state(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Estimated number of distinct hashtags used in each state."""
    return A.approx_distinct_hashtags_by_state(archive_tweets(spark, root, **inputs))


def tracked_term_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """For each tracked keyword, how many feed tweets mention it and their mean sentiment."""
    scored = S.tweet_sentiment(feed_tweets(spark, root), lexicon(spark, root))
    return A.tracked_term_sentiment(scored, read_table(spark, root, "track_terms"))


# ---- rankings -----------------------------------------------------------------------------------

def most_passionate(spark: SparkSession, root: str, n: int = 5, **inputs) -> DataFrame:
    """The n archived tweets with the highest passion."""
    return R.most_passionate(tweet_passion(spark, root, **inputs), n)


def _tweets_of_top_ids(spark: SparkSession, root: str, order: Column, n: int, **inputs) -> DataFrame:
    """The tweets of the first ``n`` ids by join-mode sentiment: rows of an id share its total, so the
    first ``n`` tweets are among them."""
    top = sentiment_by_id(spark, root, **inputs).orderBy(order, "id").limit(n)
    return archive_tweets(spark, root, **inputs).select("id", "text").join(F.broadcast(top), "id")


def most_positive(spark: SparkSession, root: str, n: int = 5, **inputs) -> DataFrame:
    """The n archived tweets with the highest join-mode sentiment."""
    return R.most_positive(_tweets_of_top_ids(spark, root, F.col("sentiment").desc(), n, **inputs), n)


def most_negative(spark: SparkSession, root: str, n: int = 5, **inputs) -> DataFrame:
    """The n archived tweets with the lowest join-mode sentiment."""
    return R.most_negative(_tweets_of_top_ids(spark, root, F.col("sentiment").asc(), n, **inputs), n)


def most_positive_lookup(spark: SparkSession, root: str, n: int = 5, **inputs) -> DataFrame:
    """The n archived tweets with the highest lookup-mode sentiment."""
    return R.most_positive(tweet_sentiment(spark, root, **inputs), n)


def most_negative_lookup(spark: SparkSession, root: str, n: int = 5, **inputs) -> DataFrame:
    """The n archived tweets with the lowest lookup-mode sentiment."""
    return R.most_negative(tweet_sentiment(spark, root, **inputs), n)


def states_by_passion(spark: SparkSession, root: str, n: int = 55, **inputs) -> DataFrame:
    """The n state codes with the highest mean passion per tweet."""
    return R.states_by_passion(state_mean_scores(spark, root, **inputs), n)


def states_by_sentiment(spark: SparkSession, root: str, n: int = 55, **inputs) -> DataFrame:
    """The n state codes with the highest mean sentiment per tweet."""
    return R.states_by_sentiment(state_mean_scores(spark, root, **inputs), n)


# ---- lexicon ------------------------------------------------------------------------------------

def words_by_score(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """The lexicon's words grouped by score."""
    return LR.words_by_score(lexicon(spark, root, **inputs))


def harshest_and_nicest(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Every lexicon word at the lowest score present and every word at the highest."""
    return LR.harshest_and_nicest(lexicon(spark, root, **inputs))


def unmatchable_lexicon_entries(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Lexicon entries that can never equal a token (phrases, hyphens, non-ASCII)."""
    return LR.unmatchable_lexicon_entries(lexicon(spark, root, **inputs))


def lexicon_word_hits(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """How often each lexicon entry occurs in the archive and its contribution to sentiment."""
    return LR.lexicon_word_hits(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


def lexicon_coverage(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """How much of the archived text the lexicon covers."""
    return LR.lexicon_coverage(archive_tweets(spark, root, **inputs), lexicon(spark, root, **inputs))


# ---- archive ------------------------------------------------------------------------------------

def archive_latest_tweets(spark: SparkSession, root: str) -> DataFrame:
    """The archive reduced to the latest saved version of each tweet id."""
    return AR.archive_latest_tweets(archive_tweets_with_lines(spark, root))


def repeated_ids(spark: SparkSession, root: str, **inputs) -> DataFrame:
    """Tweet ids saved in several archive rows, with their number of distinct versions."""
    return AR.repeated_ids(archive_tweets(spark, root, **inputs))


# ---- index --------------------------------------------------------------------------------------

def index_upsert(spark: SparkSession, root: str, index_location: str | None = None, index_options: dict | None = None) -> DataFrame:
    """Upsert the decoded archive into the search index; returns the index after the write.

    ``index_location`` is ``es://host:port/index`` or a folder, by default a new one. An index in a folder
    that doesn't exist yet starts from the documents of ``tweet_index``, merged in the same write.
    """
    index = open_index(spark, index_location or new_work_dir(spark, "tweet-index"), index_options)
    first = read_table(spark, root, "tweet_index") if isinstance(index, IndexStore) else None
    index.upsert(archive_tweets_with_lines(spark, root), ["batch_time", "line"], first)
    return index.read()


def index_query_scan(spark: SparkSession, root: str, q: str = "huh") -> DataFrame:
    """Index documents whose text has the word q (all complete documents when q is empty)."""
    return _index_query(read_table(spark, root, "tweet_index"), q)


def index_state_sentiment(spark: SparkSession, root: str, n: int = 55) -> DataFrame:
    """States ranked by mean sentiment of the index's complete documents (not the archive)."""
    docs = _index_query(read_table(spark, root, "tweet_index"), "")
    totals = A.state_emotion(S.tweet_emotion(docs, lexicon(spark, root)))
    means = totals.withColumn("sentiment_score", F.col("sentiment").cast("double") / F.col("tweets"))
    order = [F.col("sentiment_score").desc(), F.col("stateCode").asc()]
    return R.top_n(means, order, n, ["stateCode", "tweets", "sentiment_score"])


# ---- report and backfills -----------------------------------------------------------------------

def sentiment_report(spark: SparkSession, root: str, mode: str = "join", indexing: bool = False,
                     index_location: str | None = None, index_options: dict | None = None, **inputs) -> DataFrame:
    """The five-section batch report over the archive (join mode and indexing off by default).

    With ``indexing``, the tweets are upserted first into the index at ``index_location``
    (``es://host:port/index`` or a folder, by default a new one), of each id the one archived last.
    """
    tweets, index, docs, order = archive_tweets(spark, root, **inputs), None, None, None
    if indexing:
        index = open_index(spark, index_location or new_work_dir(spark, "report-index"), index_options)
        if inputs.get("archive"):
            lines = ARC.read_archive_dir(spark, inputs["archive"], inputs.get("line_sep"))
            lines = lines.withColumn("batch", F.regexp_extract("batch", r"(\d+)\D*$", 1).try_cast("long"))  # its number or time
            docs, order = ARC.decode_lines(lines, inputs.get("on_malformed", "drop"), keep=["batch", "line"]), ["batch", "line"]
        else:
            docs, order = archive_tweets_with_lines(spark, root), ["batch_time", "line"]
    return RP.sentiment_report(tweets, lexicon(spark, root, **inputs), mode, index, docs, order)


def raw_payload_backfill(spark: SparkSession, root: str, archive_root: str | None = None) -> DataFrame:
    """Raw API JSON -> original tweets -> seven-field JSON lines written as one archive batch."""
    tweets = FL.drop_retweets(IN.raw_json_ingest(read_table(spark, root, "api_payloads"), on_malformed="drop"))
    target = archive_root or new_work_dir(spark, "archive")
    ARC.write_archive_batch(RC.encode_records(tweets), target, "batch=backfill", line_col="value")
    return ARC.read_archive_dir(spark, target, ARC.END).select("line")


def publish(spark: SparkSession, records: DataFrame, name: str, topic_location: str | None, topic_options: dict | None) -> DataFrame:
    """Publish (key, value) records to a topic and return the topic's messages as (key, value).

    ``topic_location`` is ``kafka://host:port`` or a folder, by default a new one.
    """
    location = topic_location or new_work_dir(spark, "topics")
    T.publish(records, location, name, options=topic_options)
    return T.read_topic(spark, location, name, topic_options).select("key", "value")


def topic_keyed_sink(spark: SparkSession, root: str, topic: str = "tweets-in", topic_location: str | None = None,
                     topic_options: dict | None = None) -> DataFrame:
    """Publish original feed tweets keyed by id to a topic; returns what the topic holds."""
    return publish(spark, encode_records(spark, root), topic, topic_location, topic_options)


def topic_value_sink(spark: SparkSession, root: str, topic: str = "tweets-values", topic_location: str | None = None,
                     topic_options: dict | None = None) -> DataFrame:
    """Publish original feed tweets' JSON without keys to a topic; returns what the topic holds."""
    values = encode_records(spark, root).select(F.lit(None).cast("string").alias("key"), "value")
    return publish(spark, values, topic, topic_location, topic_options)


def topic_rescore(spark: SparkSession, root: str, topic: str = "tweets-scored", topic_location: str | None = None,
                  topic_options: dict | None = None) -> DataFrame:
    """Re-score the whole input-topic backlog and publish the scored records to the output topic."""
    return publish(spark, scored_records(spark, root), topic, topic_location, topic_options)


# ---- added: feed trends and de-duplication ------------------------------------------------------

def hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Tweets, total and mean sentiment and passion per hour of arrival over the live feed (lookup mode)."""
    tweets = IN.status_ingest(read_table(spark, root, "status_feed"), keep=["received_at"])
    return A.hourly_sentiment(S.with_emotion(tweets, lexicon(spark, root)))


def feed_latest_statuses(spark: SparkSession, root: str) -> DataFrame:
    """The live feed de-duplicated: per status id, the tweet from its latest delivery."""
    tweets = IN.status_ingest(read_table(spark, root, "status_feed"), keep=["received_at"])
    return AR.latest_deliveries(tweets)


# ---- upkeep -------------------------------------------------------------------------------------

def checked_lexicon(spark: SparkSession, root: str) -> Lexicon:
    """The validated ``checked_lexicon`` of ``root``, a word list without faults."""
    return lexicon_from_tables(spark, root, name="checked_lexicon")


def store_drift(spark: SparkSession, root: str) -> DataFrame:
    """Tweets that the input topic, the archive and the search index don't hold alike, to be repaired."""
    order = ["timestamp", "partition", "offset"]
    messages = DC.decode_tweets(read_table(spark, root, "topic_messages"), "value", "drop", keep=order)
    return U.store_drift(AR.latest_by_id(messages, order), archive_latest_tweets(spark, root), read_table(spark, root, "tweet_index"))


def retweet_reach(spark: SparkSession, root: str) -> DataFrame:
    """Which tweets the live feed's users spread by retweeting, how often, and their mood."""
    return U.retweet_reach(read_table(spark, root, "status_feed"), checked_lexicon(spark, root))


def lexicon_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Words of the archive that the lexicon lacks, with the mean sentiment of the tweets using them."""
    return U.lexicon_candidates(archive_latest_tweets(spark, root), checked_lexicon(spark, root))
