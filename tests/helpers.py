"""Small hand-built inputs for the operator tests."""

import datetime as dt

from ballotlake import schemas

DAO_A = "11111111-1111-1111-1111-111111111111"
DAO_B = "22222222-2222-2222-2222-222222222222"
DAO_C = "33333333-3333-3333-3333-333333333333"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def votes(spark, rows):
    """rows: (dao_id, created_at text, proposal_id, voter, vp)."""
    data = [
        (d, ts(t).date(), ts(t), p, v, "app", "1", float(vp), [float(vp)], "final")
        for d, t, p, v, vp in rows
    ]
    return spark.createDataFrame(data, schemas.VOTES)


def proposals(spark, rows):
    """rows: dict with any of the proposal columns; the rest get plain defaults."""
    out = []
    for r in rows:
        created = ts(r.get("created_at", "2026-09-01 00:00:00"))
        base = {
            "dao_id": DAO_A, "event_type": "core.proposal.created", "created_day": created.date(), "created_at": created,
            "proposal_id": "p1", "network": "1", "strategies": "[]", "author": "a", "type": "basic", "title": "t",
            "body": "b", "choices": ["For"], "start": 0, "end": 0, "quorum": 0.0, "state": "active", "scores": [],
            "scores_state": "", "scores_total": 0.0, "scores_updated": 0, "votes": 0,
            "event_time": created, "spam": False,
        }
        base.update({k: v for k, v in r.items() if k != "created_at"})
        if isinstance(base["event_time"], str):
            base["event_time"] = ts(base["event_time"])
        out.append(tuple(base[f] for f in schemas.PROPOSALS.fieldNames()))
    return spark.createDataFrame(out, schemas.PROPOSALS)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]
