"""What the corpus jobs return, against plain searches of every text, and on tables without rows.

All texts, secrets among them, are made up for these tests.
"""

import hashlib
import math
import random
import re
import zlib

import pytest

from rillet.llm import jobs, license_scan, license_texts

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PLAIN_WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SECRETS = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
               r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
PARTS = [
    "all rights reserved", "All rights. Reserved", "rights reserved", "CC-BY", "cc by cc by", "GNU General Public License", "über É K",
    "river stone house", "token = abc", "api_key: 'abcdef12'", 'PassWord" = "x/y+z=..', "AKIA" + "Q7" * 8, "AKIA" + "B" * 15,
    "0f" * 12, "0f" * 11, "ſecret=abcdefgh", "\n\n", "\U0001f600", "secret:token=abcdefgh", "...",
]


def _texts() -> list[str | None]:
    pick = random.Random(2)
    texts = [" ".join(pick.choices(PARTS, k=pick.randint(0, 12))) for _ in range(150)]
    return [*texts, None, "", " ", "all rights reserved " * 5000, texts[0]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with ``documents``; the last row has an id that another row has too."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", "web") for i, text in enumerate(_texts())]
    spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none"))
    tables = {
        "documents": "doc_id long, text string, lang string, source string", "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string", "benchmark": "item_id long, text string",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_phrases_equal_a_search_at_every_word(spark, folder):
    rows = jobs.license_notices(spark, folder).collect()
    assert len(rows) == len(_texts()) + 1
    for row in rows:
        words = PLAIN_WORDS.findall((_texts()[row.doc_id] or "").translate(AZ))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [start for start, _ in found] or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(found), min(starts), max(starts)), row.doc_id
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices_equal_a_comparison_with_every_template(spark):
    """Licence texts with some words changed, between other words, against all windows of all texts."""
    pick = random.Random(4)
    notices = [template for template in license_scan.TEMPLATES if not template.phrase]
    texts = []
    for number in range(120):
        words = [word.decode() for word in notices[number % len(notices)].words]
        for place in pick.sample(range(len(words)), min(len(words), number // len(notices) * len(words) // 40)):
            words[place] = f"other{place}"
        texts.append(" ".join([*["before"] * pick.randint(0, 400), *words, *["after"] * pick.randint(0, 400)]))
    rows = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words = [word.encode() for word in texts[row.doc_id].split()]
        found = {m.label for m in row.matches if not m.phrase}

        def meeting(width: int) -> set[str]:
            """Labels of the templates of which a window, ``width`` times as long, holds enough words."""
            met = set()
            for template in notices:
                wanted, size = set(template.words), width * len(template.words)
                needed = math.ceil(template.share * len(wanted) - 1e-9)
                if len(wanted.intersection(words)) >= needed and any(
                    len(wanted.intersection(words[i : i + size])) >= needed for i in range(max(1, len(words) - size + 1))
                ):
                    met.add(template.label)
            return met

        assert meeting(1) <= found <= meeting(10**6), row.doc_id


def test_whole_licences_are_told_apart(spark):
    texts = {
        "mit": license_texts.MIT, "bsd": license_texts.BSD_2_CLAUSE, "isc": license_texts.ISC, "apache-2.0": license_texts.APACHE_2_NOTICE,
        "gpl": license_texts.GPL_3_NOTICE, "mpl-2.0": license_texts.MPL_2_NOTICE,
    }
    table = spark.createDataFrame([(label, "word " * 300 + text.upper() + " word" * 300) for label, text in texts.items()], "doc_id string, text string")
    for row in license_scan.find_licenses(table).collect():
        assert {m.label for m in row.matches} == {row.doc_id}


def test_secrets_equal_a_search_by_plain_patterns(spark, folder):
    rows = jobs.secret_findings(spark, folder).collect()
    assert len(rows) == len(_texts()) + 1
    for row in rows:
        spans = []
        for order, (kind, (pattern, least)) in enumerate(SECRETS.items()):
            matches = [m for m in re.finditer(pattern, _texts()[row.doc_id] or "") if len(m[1]) >= least]
            assert row[f"n_{kind}"] == len(matches), (row.doc_id, kind)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in matches]
        base = ",".join(span for _, _, span in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and row.spans == base


def test_shards_hold_every_document_once(spark, folder):
    rows = jobs.document_shards(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted([*range(len(_texts())), len(_texts()) - 1])
    slots = {}
    for row in rows:
        value = (_texts()[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(value) + 16, zlib.crc32(value), "bytes", None)
        slots.setdefault(row.shard, []).append(row.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("job", [
    jobs.license_notices, jobs.token_id_files, jobs.secret_findings, jobs.document_toxicity, jobs.url_verdicts, jobs.packed_sequences,
    jobs.quality_verdicts, jobs.document_shards, jobs.benchmark_contamination, jobs.near_duplicate_components, jobs.ranked_documents,
], ids=lambda job: job.__name__)
def test_tables_without_rows_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []
