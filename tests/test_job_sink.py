"""A user-written store that shows all rows of a job or none."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.plans import udf_jobs
from rillet.sinks.custom import JobFolderStore, stored_rows, write_job
from tests.compare import assert_same, rows_of


def test_a_failed_job_shows_no_rows_and_a_retry_shows_each_once(spark, tmp_path):
    folder = str(tmp_path / "store")
    rows = spark.range(0, 400, 1, 8).select("id", F.concat(F.lit("é"), "id").alias("text"))
    write_job(rows.where("id < 100"), JobFolderStore(folder))
    # The last task fails when the others may have written all of theirs.
    failing = rows.withColumn("text", F.when(F.col("id") == 399, F.raise_error(F.lit("stop"))).otherwise(F.col("text")))
    with pytest.raises(Exception):
        write_job(failing, JobFolderStore(folder))
    assert_same(rows_of(stored_rows(spark, folder, rows.schema, "id")), rows_of(rows.where("id < 100")))
    assert not [name for name in os.listdir(folder) if name.startswith(".")]
    write_job(rows, JobFolderStore(folder))
    assert_same(rows_of(stored_rows(spark, folder, rows.schema, "id")), rows_of(rows))


def test_the_query_reads_back_its_store(spark, tables_dir):
    found = udf_jobs.custom_sink_rows(spark, tables_dir)
    assert found.count() == found.select("line_id").distinct().count() > 0
