"""moodflow: lexicon-based sentiment analytics for tweets, in batch and as a stream, on Spark.

The package turns raw posts (structured statuses, raw API JSON, keyed topic messages and
JSON-lines archives) into a typed tweet table, scores each tweet against a word lexicon
(sentiment = sum of word scores, passion = sum of their absolute values), and ranks tweets,
states, countries, cities and hashtags. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so batch and streaming share one code path.
"""

__version__ = "0.1.0"
