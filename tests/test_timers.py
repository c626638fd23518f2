"""Windows of a live stream report on time without new rows, and once more at their end."""

import time

from pyspark.sql import functions as F

from rillet.streaming.sinks import to_files
from rillet.streaming.timers import reports_on_time


def test_quiet_windows_report_on_time_and_at_their_end(spark, tmp_path):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    start = int(time.time()) // 20 * 20 + 20  # a window of 20 seconds that begins soon
    rows = [("a", start + 1, 5), ("a", start + 2, None), (None, start + 3, None), ("old", start - 4000, 7)]
    spark.createDataFrame(rows, "k string, s long, v int").withColumn("t", F.timestamp_seconds("s")).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("k string, s long, v int, t timestamp").parquet(str(tmp_path / "in"))
    reports = reports_on_time(stream, "k", "t", 20, "v", 6)
    query = to_files(reports, str(tmp_path / "out"), str(tmp_path / "ck"), trigger={"processingTime": "1 second"})
    try:
        while time.time() < start + 45 and query.isActive:
            time.sleep(1)
            done = spark.read.schema(reports.schema).parquet(str(tmp_path / "out")).where("final").count() if (tmp_path / "out").exists() else 0
            if done >= 3:
                break
    finally:
        query.stop()
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
    assert query.exception() is None
    found = spark.read.parquet(str(tmp_path / "out")).withColumn("at", F.unix_seconds("reported_at")).collect()
    for key, records, total in (("a", 2, 5), (None, 1, None), ("old", 1, 7)):
        mine = sorted((r for r in found if r.k == key), key=lambda r: r["at"])
        assert {(r.records, r.score_sum) for r in mine} == {(records, total)}
        assert [r.final for r in mine] == [False] * (len(mine) - 1) + [True]
        if key == "old":
            assert len(mine) == 1
        else:  # the rows came once, the reports every six seconds
            assert len(mine) >= 3 and mine[-1]["at"] == start + 20 and all(r["at"] % 6 == 0 for r in mine[:-1])
