"""Place staging and master upsert against plain Python; model acceptance criteria."""

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest
from crowdlens.operators import responses as R
from crowdlens.operators import staging as S
from crowdlens.sources.tables import read_table


def _typed(v, kind):
    if kind == "str":
        return v if isinstance(v, str) else None
    if kind == "num":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "strs":
        return v if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v) else None


def _python_hits(pdf):
    out = []
    for r in pdf.itertuples():
        if r.source != "google_places" or pd.isna(r.http_status) or not 100 <= r.http_status <= 399:
            continue
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("places"), list):
            continue
        for i, e in enumerate(body["places"]):
            if not isinstance(e, dict):
                continue
            dn = e.get("displayName")
            loc = e.get("location")
            out.append((r.run_id, r.name, i, _typed(e.get("id"), "str"),
                        _typed(dn.get("text"), "str") if isinstance(dn, dict) else None,
                        _typed(loc.get("latitude"), "num") if isinstance(loc, dict) else None,
                        _typed(e.get("types"), "strs"), _typed(e.get("rating"), "num"),
                        _typed(e.get("userRatingCount"), "int")))
    return out


def test_stage_places_matches_python(spark, odd):
    responses = read_table(spark, odd, "responses").dropDuplicates(R.RESPONSE_KEY)
    want = sorted(_python_hits(responses.toPandas()), key=repr)
    got = sorted((tuple(r) for r in S.stage_places(R.classify(responses)).select(
        "run_id", "query", "position", "place_id", "display_name", "lat", "types", "rating",
        "user_rating_count").collect()), key=repr)
    got = [tuple(list(x) if isinstance(x, list) else x for x in r) for r in got]
    assert got == want


def test_build_dim_place_latest_sighting_wins(spark, odd):
    responses = read_table(spark, odd, "responses")
    hits = S.stage_places(R.classify(responses))
    master = read_table(spark, odd, "dim_place")
    merged = {r.place_id: r for r in S.build_dim_place(master, hits).collect()}
    ids = {r.place_id for r in master.collect()} | {r.place_id for r in hits.collect() if r.place_id}
    assert set(merged) == ids
    cand = {}
    for r in master.collect():
        cand.setdefault(r.place_id, []).append((r.updated_at, 1, "", 0, r.display_name, r.created_at))
    for r in hits.collect():
        if r.place_id:
            cand.setdefault(r.place_id, []).append((r.collected_at, 0, r.run_id, r.position, r.display_name,
                                                    r.collected_at))
    for pid, rows in cand.items():
        best = min(rows, key=lambda c: (-c[0].timestamp(), c[1], c[2], c[3]))
        assert merged[pid].display_name == best[4]
        assert merged[pid].updated_at == max(c[0] for c in rows)
        assert merged[pid].created_at == min(c[5] for c in rows)


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
