"""Declared schemas. Nothing in moodflow infers a schema from data."""

from pyspark.sql import types as T

TWEET_COLUMNS = ["id", "text", "hashtags", "retweet", "countryCode", "stateCode", "city"]

TWEET = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("retweet", T.BooleanType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("stateCode", T.StringType()),
    T.StructField("city", T.StringType()),
])

PLACE = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

# A status as received from the live feed.
STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweeted_status", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("place", PLACE),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    ])),
    T.StructField("received_at", T.TimestampType()),
])

API_PAYLOAD = T.StructType([
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Records of a topic, as a Kafka source presents them (key and value cast to strings).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# One line of the JSON-lines archive with the time of the batch directory it sits in.
ARCHIVE_LINE = T.StructType([
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.IntegerType()),
])

TRACK_TERMS = T.StructType([T.StructField("term", T.StringType())])

# Schemas of the named tables a deployment keeps as Parquet.
TABLES = {
    "status_feed": STATUS,
    "api_payloads": API_PAYLOAD,
    "topic_messages": TOPIC_RECORD,
    "tweet_archive": ARCHIVE_LINE,
    "tweet_index": TWEET,
    "sentiment_lexicon": LEXICON,
    "checked_lexicon": LEXICON,
    "track_terms": TRACK_TERMS,
}
