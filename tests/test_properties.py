"""Property tests against small Python models: the tokenizer, count windows and lateness."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions.text import split_keep_inner
from rillet.operators import windows as W
from rillet.plans.udf_jobs import java_split

LINES = st.lists(st.text(alphabet=["a", "b", " ", "\t", "é", "😀", "\r"], max_size=8), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokenizer_matches_java_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, line string")
    got = {r.i: list(r.t) for r in df.select("i", split_keep_inner("line").alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [java_split(s) for s in lines]


VALUES = st.lists(st.one_of(st.none(), st.integers(-50, 150)), min_size=1, max_size=120)


@settings(max_examples=10, deadline=None)
@given(VALUES, st.integers(1, 12), st.integers(1, 5))
def test_count_windows_match_model(spark, values, size, slide):
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, seq long, v int")
    got = [(r.row_no, r.score_avg) for r in W.sliding_count_average(df, "k", "seq", "v", size, slide).orderBy("row_no").collect()]
    want = []
    for n in range(slide, len(values) + 1, slide):
        window = [v for v in values[max(0, n - size):n] if v is not None]
        want.append((n, sum(window) / len(window) if window else None))
    assert [(n, None if a is None else round(a, 9)) for n, a in got] == [(n, None if a is None else round(a, 9)) for n, a in want]


ARRIVALS = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 9)), min_size=1, max_size=40)


def _late_model(rows, size, lateness):
    wm, late = None, []
    for t, v in rows:
        end = (t // size) * size + size
        if wm is not None and wm >= end + lateness:
            late.append((t, v))
        wm = t if wm is None else max(wm, t)
    return sorted(late)


TIMES = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60)), min_size=1, max_size=40)


def _sessions_model(rows, gap):
    out = []
    for key in sorted({k for k, _ in rows}):
        times = sorted(t for k, t in rows if k == key)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((key, start, prev + gap, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev + gap, n))
    return sorted(out)


@settings(max_examples=10, deadline=None)
@given(TIMES)
def test_sessions_match_model(spark, rows):
    base = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(k, base + dt.timedelta(seconds=t)) for k, t in rows], "name string, time timestamp")
    got = sorted((r.name, int((r.session_start - base).total_seconds()), int((r.session_end - base).total_seconds()),
                  r.records) for r in W.sessions(df, "name", "time", 5).collect())
    assert got == _sessions_model(rows, 5)


SCORES = st.lists(st.one_of(st.none(), st.integers(0, 30)), min_size=1, max_size=40)


def _delta_model(values, threshold):
    out, ref, total = [], None, 0
    for i, v in enumerate(values):
        if v is None:
            continue
        total += v
        if ref is None:
            ref = v
        elif abs(v - ref) > threshold:
            out.append((i, i + 1, total))
            ref = v
    return out


@settings(max_examples=10, deadline=None)
@given(SCORES)
def test_emit_on_delta_matches_model(spark, values):
    from rillet.operators import emission as E

    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "subject string, seq long, score int")
    df = df.withColumn("time", F.timestamp_seconds(F.lit(0)))
    got = [(r.seq, r.records, r.score_sum) for r in E.on_delta(df, "subject", "time", 60, "seq", "score", 5).orderBy("seq").collect()]
    assert got == _delta_model(values, 5)


def _firings_model(rows, size, lateness):
    """Step-by-step simulation: one row per step, watermark = largest earlier time."""
    wm, windows, fired, out = None, {}, set(), []
    for t, v in rows:
        start = (t // size) * size
        end = start + size
        if wm is None or wm < end:
            w = windows.setdefault(start, {"on": [], "late": []})
            w["on"].append(v)
        elif wm < end + lateness:
            w = windows.setdefault(start, {"on": [], "late": []})
            w["late"].append(v)
            vals = w["on"] + w["late"]
            out.append((start, len(w["late"]), len(vals), sum(vals)))
        wm = t if wm is None else max(wm, t)
    for start, w in windows.items():
        if start + size <= wm and w["on"]:
            out.append((start, 0, len(w["on"]), sum(w["on"])))
    return sorted(out)
