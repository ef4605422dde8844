"""Stream jobs' final results equal the SQL statement of them over the same tables."""

import pytest

from moodflow.plans.reference_sql import BY_STREAM_JOB
from moodflow.streaming import jobs
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(BY_STREAM_JOB))
def test_stream_matches_reference_sql(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert_same(df, BY_STREAM_JOB[name], "sf0.01")
