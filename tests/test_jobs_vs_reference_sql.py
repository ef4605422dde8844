"""Every batch job whose result SQL can state matches that SQL on the test tables."""

import pytest

from moodflow.plans import jobs
from moodflow.plans.reference_sql import BY_JOB
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, name, sf):
    df = getattr(jobs, name)(spark, data_dir(sf))
    assert_same(df, BY_JOB[name], sf)
