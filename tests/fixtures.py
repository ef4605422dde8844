"""Small inputs the tests build. All texts, ids and places are made up for the tests.

Most words and scores of the small lexicon are from AFINN-111 by Finn Årup Nielsen (ODbL v1.0).
"""

from pyspark.sql import SparkSession

from moodflow.lexicon import Lexicon
from moodflow.schemas import LEXICON, STATUS, TWEET

# A small lexicon: the usual matchable words, plus entries that can never equal a token.
LEXICON_ROWS = [
    ("bad", -3), ("bastard", -5), ("best", 3), ("better", 2), ("free", 1), ("good", 3),
    ("n00b", -2), ("naïve", -2), ("not good", -2), ("outstanding", 5), ("suck", -3),
    ("superb", 5), ("won", 3), ("cool-headed", 2), ("Capital", 1),
]


def lexicon(spark: SparkSession, rows=None, inline_limit: int | None = None) -> Lexicon:
    df = spark.createDataFrame(rows if rows is not None else LEXICON_ROWS, LEXICON)
    return Lexicon.from_table(df) if inline_limit is None else Lexicon.from_table(df, inline_limit)


def tweet(id_, text, state="", hashtags=None, retweet=False, country="", city=""):
    return (id_, text, hashtags or [], retweet, country, state, city)


def tweets(spark: SparkSession, rows):
    return spark.createDataFrame(rows, TWEET)


def status(id_, text, place=None, tags=None, retweet_of=None, received=None):
    """place = (country, place_type, full_name, name) or None; tags = list of texts (None = no entities)."""
    import datetime as dt

    ent = None if tags is None else {"hashtags": [None if t is None else {"text": t} for t in tags]}
    pl = None if place is None else dict(zip(["country", "place_type", "full_name", "name"], place))
    rt = None if retweet_of is None else {"id": retweet_of}
    return (id_, text, rt, pl, ent, received or dt.datetime(2026, 1, 1))


def statuses(spark: SparkSession, rows):
    return spark.createDataFrame(rows, STATUS)
