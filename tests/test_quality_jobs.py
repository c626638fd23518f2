"""Data-quality reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from rillet.plans import quality_jobs as J
from tests.compare import assert_same, duck_rows, rows_of


@pytest.mark.parametrize("job,sql", [(J.student_id_name_conflicts, J.ID_NAME_CONFLICTS_SQL),
                                     (J.lateness_report, J.LATENESS_REPORT_SQL)],
                         ids=["student_id_name_conflicts", "lateness_report"])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    rows = rows_of(df)
    assert rows
    assert_same(rows, duck_rows(duck, sql, df.columns), job.__name__)


def test_subject_variants_brute_force(spark, tables_dir):
    import unicodedata
    from collections import Counter

    import pyarrow.parquet as pq

    subjects = Counter(pq.read_table(f"{tables_dir}/score_records.parquet").column("subject").to_pylist())
    want = [(None if s is None else unicodedata.normalize("NFKC", s).strip().lower(), s, n) for s, n in subjects.items()]
    got = J.subject_variants(spark, tables_dir)
    assert_same(rows_of(got), want, "subject_variants")
    canon = {r.subject: r.canonical for r in got.collect()}
    assert canon.get("Math") == "math" and canon.get(" Math") == "math"
