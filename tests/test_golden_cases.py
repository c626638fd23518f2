"""Small hand-checked inputs: five text lines, six student records and inline record sets."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.functions.records import format_student, parse_records
from rillet.functions.text import equals_ignore_case
from rillet.operators import keyed as K
from rillet.operators import records as R
from rillet.operators import tokens as T
from rillet.plans.record_jobs import group_reduce
from rillet.sinks import stores as S

TEXT = ["hello world", "hello spark", "hello flink", "thins fine", "how are you"]
# Student records: id, name, score, subject (数学 is maths, 语文 is Chinese).
STUDENTS = ["1 张三 96 数学", "2 赵四 88 语文", "3 王五 77 数学", "4 张三 53 语文", "5 赵四 89 数学", "6 王五 66 语文"]


def _words(spark):
    lines = spark.createDataFrame([(i, s) for i, s in enumerate(TEXT)], "line_id long, line string")
    return T.tokenize(lines, "line", ("line_id",), token="word")


def _students(spark):
    lines = spark.createDataFrame([(i, s) for i, s in enumerate(STUDENTS)], "line_id long, line string")
    return parse_records(lines, "line", ("line_id",)).drop("valid", "reason").withColumn("seq", F.col("id").cast("long"))


def test_word_counts(spark):
    words = _words(spark)
    assert words.count() == 11
    counts = dict(T.count_tokens(words).collect())
    assert counts["hello"] == 3 and len(counts) == 9 and sum(counts.values()) == 11
    lengths = {r.word: r.length for r in T.with_length(words).collect()}
    assert lengths["fine"] == 4 and lengths["how"] == 3 and lengths["hello"] == 5
    assert T.drop_containing(words, "hello").count() == 8
    ordered = words.withColumn("t", F.lit(0))
    running = T.running_token_count(ordered, ["line_id", "position"], "line_id").where("word = 'hello'")
    assert sorted(r.running_count for r in running.collect()) == [1, 2, 3]


def test_student_rendering_filters_and_routes(spark):
    s = _students(spark)
    first = s.where("id = '1'").select(format_student().alias("t")).first().t
    assert first == "Student{id='1', name='张三', source=96, classes='数学'}"
    assert sorted(r.id for r in R.where_contains(s, "subject", "数学").collect()) == ["1", "3", "5"]
    routed = R.split_routes(s, equals_ignore_case("subject", "数学"), "side")
    outs = R.route_outputs(routed, ["side", "main"])
    assert sorted(r.id for r in outs["side"].collect()) == ["1", "3", "5"]
    assert sorted(r.id for r in outs["main"].collect()) == ["2", "4", "6"]


def test_student_rolling_aggregates(spark):
    s = _students(spark)
    maths = R.where_equals_ignore_case(s, "subject", "数学")
    summed = K.rolling(maths, "subject", "seq", "score", "sum", "total", carry=("id", "name"))
    assert [(r.id, r.name, r.total) for r in summed.orderBy("seq").collect()] == [
        ("1", "张三", 96), ("1", "张三", 173), ("1", "张三", 262)]
    maxed = K.rolling(s, "subject", "seq", "score", "max", "top", carry=("id", "name"))
    assert sorted((r.id, r.top) for r in maxed.collect()) == [("1", 96)] * 3 + [("2", 88)] * 3
    reduced = K.rolling_reduce_max(s, "subject", "seq", "score", blank=("id", "name")).orderBy("seq").collect()
    assert [(r.id, r.name, r.score) for r in reduced] == [
        ("1", "张三", 96), ("2", "赵四", 88), ("", "", 96), ("", "", 88), ("", "", 96), ("", "", 88)]


def test_union_then_group_reduce(spark):
    left = spark.createDataFrame([(1, "1", "a", 1, "x"), (2, "2", "b", 2, "x"), (3, "3", "c", 3, "x")],
                                 "line_id long, id string, name string, score int, subject string")
    right = spark.createDataFrame([(4, "4", "d", 1, "y"), (5, "5", "e", 2, "y"), (6, "6", "f", 3, "y")], left.schema)
    single = spark.createDataFrame([(7, "7", "g", 4, "z")], left.schema)
    out = {r.subject: r for r in group_reduce(R.union_all(left, right, single)).collect()}
    assert (out["x"].id, out["x"].names, out["x"].score_sum) == ("null", "a-b-c", 6)
    assert (out["y"].id, out["y"].names, out["y"].score_sum) == ("null", "d-e-f", 6)
    assert (out["z"].id, out["z"].names, out["z"].score_sum) == ("7", "g", 4)


def test_store_states_for_students(spark):
    s = _students(spark)
    empty_hash = spark.createDataFrame([], "hash string, field string, value string")
    hashed = S.apply_hash_writes(empty_hash, S.hash_writes(s, "StuName", "id", "score", ["seq"]))
    assert sorted((r.field, r.value) for r in hashed.collect()) == [
        ("1", "96"), ("2", "88"), ("3", "77"), ("4", "53"), ("5", "89"), ("6", "66")]
    docs = S.index_documents(s, "stu", "id", ["id", "name"]).where("doc_id = '1'").first()
    assert docs.document == '{"id":"1","name":"张三"}'
    empty = spark.createDataFrame([], "id string, name string")
    table = S.apply_match_upsert(empty, s, "name", "id", ["seq"])
    assert sorted((r.id, r.name) for r in table.collect()) == [("4", "张三"), ("5", "赵四"), ("6", "王五")]


def test_word_count_of_text_files(spark):
    import os
    import tempfile

    from rillet.plans.text_jobs import word_count_text_files

    folder = tempfile.mkdtemp(prefix="rillet-text-")
    with open(os.path.join(folder, "hello.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(TEXT))
    counts = dict(word_count_text_files(spark, folder).collect())
    assert counts["hello"] == 3 and sum(counts.values()) == 11
