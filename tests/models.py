"""Plain-Python models of job semantics, used as brute-force references by the tests."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq


def delta_emissions(tables_dir: str, threshold: int = 5) -> list[tuple]:
    """emit_on_delta by brute force: per subject and minute, in arrival order, report when a
    score moves more than ``threshold`` from the last reporting score."""
    pdf = pq.read_table(f"{tables_dir}/score_records.parquet").to_pandas()
    pdf = pdf[pdf.event_time.notna()].copy()
    pdf["ws"] = pdf.event_time.dt.floor("60s")
    pdf["subject"] = pdf["subject"].astype(object)
    out = []
    for (subj, _), g in pdf.groupby(["subject", "ws"], dropna=False):
        g = g.sort_values("arrival_seq", kind="stable")
        ref, n, s = None, 0, 0
        for row in g.itertuples():
            n += 1
            if pd.isna(row.score):
                continue
            s += int(row.score)
            if ref is None:
                ref = int(row.score)
            elif abs(int(row.score) - ref) > threshold:
                out.append((None if pd.isna(subj) else subj, int(row.arrival_seq), n, s))
                ref = int(row.score)
    return out
