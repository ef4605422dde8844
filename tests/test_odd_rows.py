"""Every SQL-checkable job over tables with nulls, repeated rows and repeated keys.

The odd tables' own lexicon is faulty on purpose (NULL scores, repeated words) and must fail the
lexicon load, so this test pairs the odd tables with a valid lexicon in a folder of its own.
"""

import os
import shutil

import pytest

from moodflow.lexicon import LexiconError
from moodflow.plans import jobs
from moodflow.plans.reference_sql import BY_JOB, BY_STREAM_JOB
from moodflow.streaming import jobs as streams
from tests import compare
from tests.conftest import TABLES, data_dir


@pytest.fixture(scope="module")
def odd_root(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("odd-with-lexicon"))
    for t in TABLES:
        src = data_dir("sf0.01") if t == "sentiment_lexicon" else data_dir("odd")
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    return root


def test_odd_lexicon_is_rejected(spark):
    with pytest.raises(LexiconError):
        jobs.lexicon(spark, data_dir("odd"))


@pytest.mark.parametrize("name", sorted(BY_JOB) + sorted(BY_STREAM_JOB))
def test_odd_rows_match_reference_sql(spark, odd_root, monkeypatch, name):
    monkeypatch.setattr(compare, "data_dir", lambda sf: odd_root)
    fn = getattr(jobs, name, None) if name in BY_JOB else getattr(streams, name)
    sql = BY_JOB.get(name) or BY_STREAM_JOB[name]
    compare.assert_same(fn(spark, odd_root), sql, "odd")
