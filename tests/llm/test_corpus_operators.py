"""Corpus operators against brute-force versions, on small rows that hold nulls, blanks and repeats.

All texts, secrets among them, are made up for these tests.
"""

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rillet.llm import (
    decontamination, license_scan, near_duplicates, packing, quality, secret_scan, sharding, token_files, token_ids,
    toxicity, url_filter,
)

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PLAIN_WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
WORDS = "the of and is été über rain SUN tree house river stone bird. cloud, É K 42".split()
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def _texts() -> list[str | None]:
    pick = random.Random(5)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(0, 90))) for _ in range(60)]
    texts[3] += " " + PASSAGE + "! " + PASSAGE[4:]
    texts[4] = PASSAGE.upper().replace(" ", "\n")
    return [*texts, None, "", "  \t\n", texts[0], texts[0] + " more", "word " * 3000, "a  b\n\n c \x1c d'll",
            "<|endoftext|>starts", "in<|endoftext|>side and <|endoftext|> out", "ends<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with an extra column and one row that stands twice."""
    rows = [(i, t, "en", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, hashes long")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_passages_equal_a_search_of_every_window(spark, docs):
    items = [(1, PASSAGE), (2, "rain sun"), (3, None), (4, "..."), (5, PASSAGE[4:]), (6, "tree")]
    found = decontamination.find_item_passages(docs, spark.createDataFrame(items, "item_id int, text string"))
    rows = found.select("doc_id", "n_words", decontamination.hit_words(F.col("hit_starts")).alias("hit"), "items").collect()
    windows = []
    for key, text in items:
        words = PLAIN_WORDS.findall((text or "").translate(AZ))
        n = min(10, len(words))
        windows += [(words[i : i + n], str(key)) for i in range(len(words) - n + 1) if n]
    assert len(rows) == docs.count()
    for row in rows:
        words = PLAIN_WORDS.findall((_texts()[row.doc_id] or "").translate(AZ))
        hit, keys = set(), set()
        for window, key in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    keys.add(key)
        assert (row.n_words, row.hit, row["items"] or []) == (len(words), len(hit), sorted(keys)), row.doc_id


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    prints = {}
    for key, text in enumerate(_texts()):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(AZ))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {key: key for key in prints}
    for _ in prints:  # enough rounds for any chain
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert len(rows) == docs.count()
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], root[r.doc_id]) for r in rows)


def test_tiled_groups_lose_no_link(spark):
    values = np.random.default_rng(3).integers(0, 2**12, 300).astype(np.int64)  # dense: most are linked
    distinct = sorted(set(values.tolist()))
    table = spark.createDataFrame([(v,) for v in distinct], "fingerprint long")
    roots = near_duplicates.connected_components(near_duplicates.fingerprint_links(table, len(distinct), 1, tile=20))
    got = {r.node: r.root for r in roots.collect()}
    root = {v: v for v in distinct}
    for _ in distinct:
        before = dict(root)
        for a in distinct:
            for bit in range(12):
                if a ^ 1 << bit in root:
                    root[a] = min(root[a], root[a ^ 1 << bit])
        if root == before:
            break
    assert {v: got.get(v, v) for v in distinct} == root


def test_close_fingerprints_share_a_key_of_any_length(spark):
    pick = random.Random(9)
    pairs = []
    for number in range(300):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), 4):
            b ^= 1 << bit
        pairs += [(number, a - 2**63), (number, b - 2**63)]
    table = spark.createDataFrame(pairs, "pair long, fingerprint long")
    for bits, copies in ((0, 1), (8, 5), (16, 15), (27, 35), (30, 70)):
        keys = near_duplicates.band_keys(4, bits)
        assert len(keys) == copies  # whatever the number of fingerprints
        rows = table.select("pair", F.array(*keys).alias("keys")).collect()
        found = {}
        for row in rows:
            assert all(0 <= key < 2**bits for key in row["keys"])
            found.setdefault(row["pair"], []).append(row["keys"])
        assert all(any(x == y for x, y in zip(a, b)) for a, b in found.values())


@pytest.mark.parametrize("size", [0, 1, 1023, 1025, 3000])
@pytest.mark.parametrize("top", [2, 300, 50_257, 2**33, 2**64 - 1])
def test_ids_of_any_width_survive_coding(size, top):
    ids = np.random.default_rng(size).integers(0, top, size, dtype=np.uint64)
    ids[: size // 2] >>= np.uint64(7)
    assert np.array_equal(token_files.decode_ids(*token_files.encode_ids(ids), size), ids)


def _ids(text: str | None, end: int) -> bytes:
    from tokenizers import Tokenizer

    with open(f"{__import__('os').environ['TOKENIZER_DIR']}/{token_ids.TOKENIZER_FILE}") as file:
        ids = Tokenizer.from_str(file.read()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_token_files_hold_all_ids_in_order(spark, docs, nothing, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"))
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*range(len(_texts())), 5])
    start = 0
    for row in rows:
        assert (row.start, bytes(row.ids)) == (start, _ids(_texts()[row.doc_id], 2))
        start += row.n_tokens
    token_files.write_token_files(nothing, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packed_pieces_hold_every_id_once(docs, nothing):
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"])).collect()
    texts, sequences = {}, {}
    for row in sorted(rows, key=lambda r: r.start):
        assert row.ids_crc32 == zlib.crc32(row.ids) and len(row.ids) == 4 * row.length
        texts[row.doc_id] = texts.get(row.doc_id, b"") + bytes(row.ids)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert texts == {key: _ids(text, 1) for key, text in enumerate(_texts())}
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert packing.pack_documents(nothing).count() == 0


def test_quality_figures_equal_plain_counting(docs, nothing):
    rows = quality.judge_quality(docs).select("doc_id", "quality.*").collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = _texts()[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)} if len(runs) < 500 else set(range(len(words)))
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.judge_quality(nothing).count() == 0


def test_languages_without_a_profile_are_left_to_the_base_rules(spark):
    text = "".join(chr(0x4E00 + i * 7 % 5000) + (" " if i % 9 == 8 else "") for i in range(1200))
    english = "The house of the old man is by the river, and it was not for sale. " * 2
    rows = [(1, text, "zh"), (2, text, None), (3, text, "en"), (4, "short text", "zh")] + [
        (10 + i, english + " ".join(WORDS[i % 5 :]) + f" and this is the end of it, as he said {i}.", "en") for i in range(200)
    ]
    judged = {r.doc_id: r.quality for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert judged[1].kept and judged[2].kept and judged[1].class_distance is None
    assert not judged[3].kept and judged[3].class_distance > quality.MAX_CLASS_DISTANCE
    assert not judged[4].kept


def test_secrets_are_scanned_once_and_found_on_all_paths(spark, tmp_path):
    texts = ['é Token = "abcdef123" x', "AKIA" + "B" * 16, "a" * 24, "password: abc", None, 'é Token = "abcdef123" x']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    for _ in (1, 2):
        found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.scan_secrets(docs, ledger).collect()}
        assert found == {0: [("assign", 2, 20)], 1: [("access", 0, 20)], 2: [("hex", 0, 24)], 3: [], 4: [], 5: [("assign", 2, 20)]}
        assert secret_scan.read_ledger(spark, ledger).count() == 5  # distinct texts, not scanned again
    redacted = secret_scan.scan_secrets(docs, ledger).join(docs, "doc_id").select(
        "doc_id", secret_scan.redact(F.col("text"), F.col("findings")).alias("t")
    )
    assert {r.doc_id: r.t for r in redacted.collect()}[0] == 'é [secret]" x'


def test_license_phrases_and_notices(docs, nothing, spark):
    texts = ["All rights reserved. CC-BY all rights Reserved", "x " * 40 + "Released under the MIT License.", "rights reserved all", None]
    rows = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: {(m.label, m.phrase, m.start) for m in r.matches if m.phrase} for r in rows}
    assert found == {0: {("reserved", True, 0), ("cc-by", True, 3), ("reserved", True, 5)}, 1: set(), 2: set(), 3: set()}
    assert {m.label for r in rows for m in r.matches if not m.phrase} == {"mit"}
    assert license_scan.find_licenses(nothing).count() == 0


def test_toxicity_is_learned_from_document_labels(spark):
    pick = random.Random(1)
    rows = []
    for key in range(600):
        sentences = [" ".join(pick.choices(WORDS, k=8)) for _ in range(6)]
        if key % 4 == 0:
            sentences[2] += " nastyword"
        rows.append((key, ". ".join(sentences), int(key % 4 == 0)))
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scored[key].score >= 0.7) == bool(label) for key, _, label in rows[400:])
    worst = scored[400]
    assert "nastyword" in rows[400][1][worst.worst_start : worst.worst_end]
    assert scored[600].score == scored[601].score == 0


def test_urls_follow_the_longest_rule_else_the_model(spark):
    urls = ["http://A.Example.NET/en/1", "http://x.net/", "http://x.net", "http://x.org/fr/?a=1", "nothing", None, "http://notnet/"]
    urls += [f"http://site{i}.com/p{i}" for i in range(40)] + [f"http://casino-win{i}.com/p" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.label_by_host_words(pages)).collect()}
    assert [rows[i].rule for i in range(7)] == ["example.net/en/", "net/", None, "org/fr/", None, None, None]
    assert (rows[0].host, rows[0].path, rows[5].host) == ("a.example.net", "/en/1", "")
    assert {rows[i].verdict for i in range(7, 47)} == {"allow"} and {rows[i].verdict for i in range(47, 87)} == {"block"}
    unlabelled = url_filter.judge_urls(pages, spark.createDataFrame([], "url string, junk int")).collect()
    assert len(unlabelled) == len(urls)


def test_urls_on_new_hosts_are_judged_by_their_form(spark):
    """Made-up URLs: junk mostly has a query, and nearly every labelled host stands alone."""
    def address(i: int, host: str) -> str:
        return f"http://{host}/p{i}" + ("?a=1&b=2" if i % 3 == 0 else "")

    labelled = [(address(i, f"w{i}.com"), int((i % 3 == 0) != (i % 20 == 0))) for i in range(900)]
    labelled += [(address(i, f"h{i}.shared{i % 2}.com"), int(i % 3 == 0)) for i in range(100)]
    pages = spark.createDataFrame([(i, address(i, f"n{i}.org")) for i in range(300)], "page_id long, url string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame(labelled, "url string, junk int"), rules=()).collect()
    assert len(rows) == 300 and all((r.verdict == "block") == (r.page_id % 3 == 0) for r in rows)


def test_wrong_labels_on_shared_hosts_do_not_decide_their_own_urls(spark):
    """Made-up URLs on two suffixes: junk has a query, and 60 labels are wrong."""
    urls = [f"http://host.s{i % 2}.com/{1000 + i}" + ("?a=1&b=2" if i % 3 == 0 else "") for i in range(1200)]
    wrong = set(random.Random(1).sample(range(1200), 60))
    labelled = [(url, int((i % 3 == 0) != (i in wrong))) for i, url in enumerate(urls)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame(labelled, "url string, junk int"), rules=()).collect()
    followed = [r.page_id for r in rows if (r.verdict == "block") != (r.page_id % 3 == 0)]
    assert len(rows) == 1200 and len(followed) < 20


def test_suffix_figures_count_labels_outside_the_training_sample(spark):
    """Made-up URLs of one form, so only the other labels of a suffix tell junk."""
    urls = [(f"http://h{i % 10}.s{i // 10:03}.com/{i % 10}", i // 10 % 2) for i in range(2000)]
    pages = spark.createDataFrame([(s, f"http://hx.s{s:03}.com/5") for s in range(200)], "page_id long, url string")
    labelled = spark.createDataFrame(urls, "url string, junk int")
    rows = url_filter.judge_urls(pages, labelled, rules=(), max_rows=100).collect()
    assert len(rows) == 200 and all((r.verdict == "block") == bool(r.page_id % 2) for r in rows)


def test_shards_have_near_equal_bytes_and_gapless_positions(spark, nothing):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = sharding.shard_documents(docs, 7).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 100
    assert all(sorted(r.position for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(7))
    assert sharding.shard_documents(nothing, 7).count() == 0
    held = {slot: 10 for slot in range(70)}
    before = sharding.plan_shards(held, 7)
    after = sharding.plan_shards(held, 8, before)
    assert all(after[slot] == before[slot] or after[slot] == 7 for slot in held)


def test_later_runs_rebalance_the_saved_shard_map(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    maps = str(tmp_path / "maps")
    before = {r.doc_id: r.shard for r in sharding.shard_documents(docs.where("doc_id < 2700"), 7, maps=maps).collect()}
    after = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 7, maps=maps).collect()}
    assert len(after) == 3000 and sum(after[key] != shard for key, shard in before.items()) < 270
    assert sharding.latest_map(spark, maps).first().version == 2
    fewer = sharding.shard_documents(docs, 5, maps=maps).collect()
    assert len(fewer) == 3000 and {r.shard for r in fewer} == set(range(5))
