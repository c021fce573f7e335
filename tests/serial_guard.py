"""A plain serial screening guard over pandas frames, one request at a time."""

from __future__ import annotations

import pandas as pd


def serial_guard(requests: pd.DataFrame, screenings: pd.DataFrame, lo: int = 1, hi: int = 10) -> pd.DataFrame:
    uniq = screenings.drop_duplicates("screening_id")
    where = {}
    counts: dict = {}
    for r in uniq.itertuples(index=False):
        d = None if pd.isna(r.screening_date) else r.screening_date
        where[int(r.screening_id)] = d
        if d is not None:
            counts[d] = counts.get(d, 0) + 1
    reqs = requests[requests["kind"] == "screening"].drop_duplicates("seq").sort_values("seq")
    out = []
    for r in reqs.itertuples(index=False):
        p = r.screening
        no_film = p is not None and p["op"] != "delete" and pd.isna(p["film_id"])
        if p is None or p["screening_id"] is None or p["op"] not in ("delete", "insert", "update") or no_film:
            out.append((r.seq, None if p is None else p["op"], None if p is None else p["screening_id"],
                        "refused", "invalid_request"))
            continue
        sid, op = int(p["screening_id"]), p["op"]
        t = p["screening_date"]
        t = None if t is None or pd.isna(t) else t
        reason = None
        if op == "delete":
            if sid not in where:
                reason = "unknown_screening"
            elif where[sid] is None or counts.get(where[sid], 0) <= lo:
                reason = "last_of_day"
            else:
                counts[where[sid]] -= 1
                del where[sid]
        elif op == "insert":
            if sid in where:
                reason = "duplicate_key"
            elif t is not None and counts.get(t, 0) >= hi:
                reason = "day_full"
            else:
                where[sid] = t
                counts[t] = counts.get(t, 0) + 1
        else:
            if sid not in where:
                reason = "unknown_screening"
            elif where[sid] == t:
                pass
            elif t is not None and counts.get(t, 0) >= hi:
                reason = "day_full"
            elif where[sid] is None or counts.get(where[sid], 0) <= lo:
                reason = "last_of_day"
            else:
                counts[where[sid]] -= 1
                counts[t] = counts.get(t, 0) + 1
                where[sid] = t
        out.append((r.seq, op, sid, "refused" if reason else "accepted", reason))
    return pd.DataFrame(out, columns=["seq", "op", "screening_id", "status", "reason"])
