"""Physical plans: scoring stays in the JVM, lookup scoring needs no shuffle, the lexicon join is broadcast,
filters and column pruning reach the Parquet scan."""

from moodflow.operators import aggregates as A
from moodflow.operators import scoring as S
from moodflow.plans import jobs
from moodflow.schemas import TABLES
from moodflow.sources.tables import table_path
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_scoring_has_no_python_and_no_shuffle(spark):
    root = data_dir("sf0.01")
    lex = jobs.lexicon(spark, root)
    # Read without spreading, as a large table with many splits would be read.
    tweets = spark.read.schema(TABLES["tweet_archive"]).parquet(table_path(root, "tweet_archive"))
    plan = _plan(S.tweet_sentiment(jobs.ARC.archive_scan(tweets, "drop"), lex))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_word_join_broadcasts_the_lexicon(spark):
    plan = _plan(jobs.word_scores(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_state_totals_aggregate_partially_before_shuffle(spark):
    plan = _plan(A.state_emotion(jobs.archive_emotion(spark, data_dir("sf0.01"))))
    assert plan.count("HashAggregate") >= 2


def test_index_query_pushes_filters_and_prunes(spark):
    df = jobs.index_query_scan(spark, data_dir("sf0.01"), q="huh")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id)" in plan
    assert "ReadSchema" in plan
