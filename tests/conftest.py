import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["status_feed", "api_payloads", "topic_messages", "tweet_archive", "tweet_index", "sentiment_lexicon", "checked_lexicon",
          "track_terms"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("moodflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodflow-ckpt-", dir="/tmp"))
    yield s


@pytest.fixture()
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="moodflow-test-", dir="/tmp")
