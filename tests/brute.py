"""Plain-Python statements of the scoring rules, row by row, used as the
brute-force reference for the Spark jobs."""

from __future__ import annotations

import re
import textwrap

import duckdb

POS = {"the": 1, "le": 1, "der": 1, "el": 1}
NEG = {"of": 1, "de": 1, "und": 1, "idiot": 10, "stupid": 10, "loser": 10, "pathetic": 10, "trash": 10,
       "scum": 10, "clown": 10, "worthless": 10, "disgusting": 10, "moron": 10}


def chunks(text, width=500):
    return [] if text is None else textwrap.wrap(text, width)


def predict(chunk, failures=True):
    if failures and re.search("[a-zA-Z]{101}", chunk):
        return ("NEUTRAL", 0.5, True)
    toks = re.findall("[a-z]+", chunk.lower())
    p_ = sum(POS.get(t, 0) for t in toks)
    n_ = sum(NEG.get(t, 0) for t in toks)
    p = (p_ + 1) / (p_ + n_ + 2)
    return ("POSITIVE" if p >= 0.5 else "NEGATIVE", max(p, 1 - p), False)


def signed(pred):
    label, score, _ = pred
    return 2 * score - 1 if label == "POSITIVE" else -(2 * score - 1) if label == "NEGATIVE" else 0.0


def summary(text):
    preds = [predict(c) for c in chunks(text)]
    n = len(preds)
    if not n:
        return dict(average_score=0.0, first_chunk_score=None, last_chunk_score=None, num_chunks=0,
                    failed_chunks=0, signed_average_score=0.0, signed_first=None, signed_last=None, preds=[])
    s = [signed(p) for p in preds]
    return dict(
        average_score=sum(p[1] for p in preds) / n, first_chunk_score=preds[0][1], last_chunk_score=preds[-1][1],
        num_chunks=n, failed_chunks=sum(p[2] for p in preds), signed_average_score=sum(s) / n,
        signed_first=s[0], signed_last=s[-1], preds=preds,
    )


def current_calls(folder):
    """Current calls as dicts, via DuckDB (latest loaded_at, then delivery_id)."""
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY call_id
            ORDER BY loaded_at DESC, delivery_id DESC) rn FROM read_parquet('{folder}/member_calls.parquet'))
            WHERE rn = 1"""
    )
    cols = [d[0] for d in rows.description]
    return [dict(zip(cols, r)) for r in rows.fetchall()]


def all_calls(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT * FROM read_parquet('{folder}/member_calls.parquet')")
    cols = [d[0] for d in rows.description]
    return [dict(zip(cols, r)) for r in rows.fetchall()]
