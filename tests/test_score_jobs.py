"""Rankings, score changes, repaired lines and word weights."""

from rillet.functions.records import parse_records
from rillet.plans import history_jobs, record_jobs, text_jobs
from tests.compare import assert_same, duck_rows, rows_of


def _records(spark, tables_dir):
    """(time, place, id, subject, score) of files and messages, each message once."""
    lines = record_jobs.parsed_lines(spark, tables_dir, ("line_id", "file_time", "file_name", "line_no")).collect()
    messages = record_jobs.kafka_to_table(spark, tables_dir).collect()
    return (
        [(r.file_time, (0, r.file_name, r.line_no, r.line_id), r.id, r.subject, r.score) for r in lines],
        [(r.msg_time, (1, "", r.kafka_partition, r.msg_offset), r.id, r.subject, r.score) for r in messages],
    )


def test_rankings_equal_plain_counting(spark, tables_dir):
    latest, by_subject, totals = {}, {}, {}
    for _, _, key, subject, score in sorted(sum(_records(spark, tables_dir), []), key=lambda r: r[:2]):
        latest[key, subject] = score
    for (key, subject), score in latest.items():
        by_subject.setdefault(subject, []).append(score)
        totals[key] = totals.get(key, 0) + score
    below = {subject: sorted(scores) for subject, scores in by_subject.items()}
    every = sorted(totals.values())
    from bisect import bisect_right

    expected = [
        (key, subject, score, 1 + len(below[subject]) - bisect_right(below[subject], score), totals[key], 1 + len(every) - bisect_right(every, totals[key]))
        for (key, subject), score in latest.items()
    ]
    found = history_jobs.exam_rankings(spark, tables_dir)
    assert_same(rows_of(found, ["id", "subject", "score", "subject_rank", "total", "total_rank"]), expected, "rankings")


def test_changes_equal_a_search_per_message(spark, tables_dir):
    lines, messages = _records(spark, tables_dir)
    by_key = {}
    for time, place, key, subject, score in sorted(lines, key=lambda r: r[:2]):
        by_key.setdefault((key, subject), []).append((time, place[3], score))
    expected = []
    for time, (_, _, partition, offset), key, subject, score in messages:
        earlier = [r for r in by_key.get((key, subject), []) if r[0] <= time]
        line, before = earlier[-1][1:] if earlier else (None, None)
        expected.append((partition, offset, key, subject, score, line, before, None if before is None else score - before))
    found = history_jobs.score_changes_by_message(spark, tables_dir)
    assert found.columns == ["kafka_partition", "msg_offset", "id", "subject", "score", "line_id", "file_score", "change"]
    assert any(r[5] is not None for r in expected)
    assert_same(rows_of(found), expected, "changes")


def test_only_formatting_is_repaired(spark, tables_dir, tmp_path):
    # Lines spoiled on purpose, made up for this test.
    lines = ["1  a  5  x", "1 a 5.0 x", "1 a ５ x", "﻿1\ta　+07.000 x more\r", "1 a 5", "1 a 5.5 x", "1 a null x", "", "1 a 2147483648.0 x"]
    table = spark.createDataFrame([(i, "f", i, line, None) for i, line in enumerate([*lines, "1 a 5 x"])],
                                  "line_id long, file_name string, line_no int, line string, file_time timestamp")
    table.write.parquet(str(tmp_path / "score_lines.parquet"))
    for _ in range(2):  # a second run adds nothing
        found = record_jobs.repair_quarantined_lines(spark, str(tmp_path), str(tmp_path / "records"))
    rows = {r.line_id: tuple(r)[1:] for r in found.collect()}
    good = (True, "1", "a", 5, "x")
    assert rows == {0: good, 1: good, 2: good, 3: (True, "1", "a", 7, "x"), **{i: (False, None, None, None, None) for i in range(4, 9)}}
    assert spark.read.parquet(str(tmp_path / "records")).count() == 4
    repaired = record_jobs.repair_quarantined_lines(spark, tables_dir).where("repaired")
    again = parse_records(repaired.selectExpr("line_id", "concat_ws(' ', id, name, score, subject) AS line"), "line", ("line_id",))
    assert repaired.count() > 0
    assert_same(rows_of(again, ["line_id", "id", "name", "score", "subject"]), rows_of(repaired, ["line_id", "id", "name", "score", "subject"]))


def test_word_weights(spark, duck, tables_dir):
    found = text_jobs.word_weights_by_file(spark, tables_dir)
    assert_same(rows_of(found), duck_rows(duck, text_jobs.WORD_WEIGHTS_SQL, found.columns), "weights")
