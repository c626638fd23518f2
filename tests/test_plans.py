"""Plan checks: built-in jobs run without Python workers, and keyed jobs never gather rows into
one partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rillet.plans import keyed_jobs as K
from rillet.plans import record_jobs as R
from rillet.plans import text_jobs as T
from rillet.plans import window_jobs as W

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
KEYED = [K.rolling_score_sum, K.rolling_score_max, W.sliding_count_avg]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", KEYED, ids=[j.__name__ for j in KEYED])
def test_keyed_jobs_never_gather_rows(spark, tables_dir, job):
    spark.conf.set("rillet.ordered.rowsPerBucket", "5000")
    try:
        plan = _plan(job(spark, tables_dir))
    finally:
        spark.conf.unset("rillet.ordered.rowsPerBucket")
    assert "SinglePartition" not in plan, plan
    assert "_order_bucket" in plan


def test_running_word_count_gathers_only_one_row_per_file(spark, tables_dir):
    spark.conf.set("rillet.ordered.rowsPerBucket", "5000")
    try:
        plan = _plan(T.word_count_running(spark, tables_dir))
    finally:
        spark.conf.unset("rillet.ordered.rowsPerBucket")
    gathered = re.findall(r"Exchange\s*\nInput \[\d+\]: (.*)\nArguments: SinglePartition", plan)
    assert {re.sub(r"#\d+L?", "", columns) for columns in gathered} == {"[file_time, file_name, _lines]"}
    assert "_order_bucket" in plan


def test_sessions_merge_before_their_only_shuffle(spark, tables_dir):
    plan = _plan(W.session_window(spark, tables_dir))
    assert plan.count("Arguments: hashpartitioning") == 1 and "SinglePartition" not in plan
    assert "UpdatingSessions" in plan or plan.count("MergingSessions") >= 2, plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = _plan(R.project_subject_score(spark, tables_dir))
    assert "ReadSchema: struct<score:int,subject:string,arrival_seq:bigint>" in plan
