"""The corpus pipeline on rows without an id, with an id that stands on two texts, and repeated rows.

All texts, secrets among them, are made up for these tests.
"""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
RIVER = "the river runs past the old stone house and under the bridge to the sea"
TREE = "a tall tree stands alone on its hill where many birds build nests every spring"


def _docs(spark, *rows):
    return spark.createDataFrame([(key, text, "en", "web", len(text or "")) for key, text in rows], SCHEMA)


def _rows(docs) -> Counter:
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_one_row_of_every_near_duplicate_group_stays(spark):
    docs = _docs(
        spark, (None, RIVER), (None, RIVER), (None, RIVER.upper()), (3, TREE), (3, TREE), (5, TREE), (None, TREE),
        (3, PASSAGE), (4, PASSAGE), (None, None), (None, ""),
    )
    kept = _rows(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, ""))
    assert sum(kept.values()) == 4
    assert kept[3, TREE] == kept[3, PASSAGE] == 1
    assert kept[None, RIVER] + kept[None, RIVER.upper()] == kept[None, None] + kept[None, ""] == 1


def test_benchmark_passages_go_and_clean_texts_stay(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _docs(spark, (None, "so " + PASSAGE), (None, RIVER), (None, RIVER), (7, PASSAGE), (7, TREE), (8, None))
    kept = _rows(corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)))
    assert kept == {(None, RIVER): 2, (7, TREE): 1, (8, None): 1}


def test_secrets_are_redacted_in_their_own_text_only(spark):
    key, token = "AKIA" + "B" * 16, "a" * 24
    docs = _docs(spark, (None, f"x {key}"), (None, f"x {key}"), (7, f"{token} y"), (7, f"long {RIVER} {key}"), (7, TREE), (8, None))
    redacted = corpus_pipeline.redact_secrets(spark, docs, "")
    assert _rows(redacted) == {
        (None, "x [secret]"): 2, (7, "[secret] y"): 1, (7, f"long {RIVER} [secret]"): 1, (7, TREE): 1, (8, None): 1
    }
    assert all(r.n_chars == len(r.text or "") for r in redacted.collect())
