"""Brute-force, row-at-a-time versions of the detection semantics, written directly
from their definitions in plain Python, to check the Spark operators against."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd


def _is_letter(c: str) -> bool:
    return unicodedata.category(c).startswith("L")


def _is_digit(c: str) -> bool:
    return unicodedata.category(c).startswith("N")


def _is_word(c: str) -> bool:
    return c == "_" or _is_letter(c) or _is_digit(c)


def tokens(text: str | None) -> list[str]:
    """Maximal runs of letters, digits and '_'; a single '.', ':' or apostrophe between
    two letters, or '.', ',', ';' or apostrophe between two digits, joins runs."""
    if text is None:
        return []
    out, cur = [], []
    for i, c in enumerate(text):
        if _is_word(c):
            cur.append(c)
            continue
        if cur and i + 1 < len(text):
            prev, nxt = text[i - 1], text[i + 1]
            if c in ".:'" and _is_letter(prev) and _is_letter(nxt):
                cur.append(c)
                continue
            if c in ".,;'" and _is_digit(prev) and _is_digit(nxt):
                cur.append(c)
                continue
        if cur:
            out.append("".join(cur).lower())
            cur = []
    if cur:
        out.append("".join(cur).lower())
    return out


def has_token(text, term: str) -> bool:
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return False
    return term.lower() in tokens(text)


def event_time(date, errorcode):
    if date is None or (isinstance(date, float) and pd.isna(date)):
        return None
    if len(date) >= 3 and date[2] == "-":
        date = "20" + date
    try:
        base = dt.datetime.strptime(date[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    ms = 0 if errorcode is None or (isinstance(errorcode, float) and pd.isna(errorcode)) \
        else int(errorcode)
    return base + dt.timedelta(milliseconds=ms)


def claimed_ids(incidents: pd.DataFrame) -> set[str]:
    ids = set()
    for evs in incidents["events"]:
        if evs is None or (isinstance(evs, float) and pd.isna(evs)):
            continue
        ids.update(x for x in evs if x is not None)
    return ids


def passing(events: pd.DataFrame, incidents: pd.DataFrame, level="error", term="hdfs",
            substring="HDFS", component=None, need_component=True) -> pd.DataFrame:
    claimed = claimed_ids(incidents)
    rows = []
    for r in events.itertuples(index=False):
        if need_component and r.component is None:
            continue
        if component is not None and r.component != component:
            continue
        if not has_token(r.loglevel, level):
            continue
        if term is not None and not has_token(r.message, term):
            continue
        if substring is not None and (r.message is None or substring not in r.message):
            continue
        if r.partofincident == "YES" or r.doc_id in claimed:
            continue
        rows.append((r.doc_id, r.component, event_time(r.date, r.errorcode)))
    return pd.DataFrame(rows, columns=["doc_id", "component", "event_time"])


def oldest_first_key(row):
    t = row["event_time"]
    return (t is None or pd.isna(t), t if t is not None and not pd.isna(t) else dt.datetime.min,
            row["doc_id"])


def chunks(hits: pd.DataFrame, size: int) -> dict[tuple[str, int], list[str]]:
    out: dict[tuple[str, int], list[str]] = {}
    for comp, grp in hits.groupby("component"):
        ordered = sorted(grp.to_dict("records"), key=oldest_first_key)
        for i, r in enumerate(ordered):
            out.setdefault((comp, i // size), []).append(r["doc_id"])
    return {k: sorted(v) for k, v in out.items()}
