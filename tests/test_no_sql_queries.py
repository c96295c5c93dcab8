"""Queries without reference SQL, checked against plain Python or their definition."""

import datetime as dt
import json
import re
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from crowdlens.operators import popularity as pop
from crowdlens.operators import responses as R
from crowdlens.operators import staging as S
from crowdlens.plans import staging
from crowdlens.sources.tables import read_table


def test_field_masks_project_staged_hits(spark, odd):
    hits = S.stage_places(R.classify(read_table(spark, odd, "responses")))
    for mask, cols in S.FIELD_MASKS.items():
        out = S.select_place_fields(hits, mask)
        assert out.columns == ["run_id", "collected_at", "position", *cols]
        assert out.count() == hits.count()


def _count_ok(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -2**63 <= v < 2**63
    if isinstance(v, str):
        m = re.fullmatch(r"\s*(-?[0-9]+)\s*", v, flags=re.ASCII)
        return bool(m) and -2**63 <= int(m.group(1)) < 2**63
    return False


def _time_ok(v):
    return isinstance(v, str) and bool(
        re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})", v)
        or re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", v))


def test_payload_cast_errors_match_python(spark, odd):
    responses = read_table(spark, odd, "responses")
    got = {(r.collected_date, r.field): (r.rows, r.bad) for r in S.payload_cast_errors(R.classify(responses)).collect()}
    pdf = R.distinct_responses(responses).toPandas()
    rows, bad = {}, {}
    for r in pdf.itertuples():
        if r.source != "seoul_population" or pd.isna(r.http_status) or not 100 <= r.http_status <= 399:
            continue
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("rows"), list):
            continue
        day = pd.Timestamp(r.collected_at).tz_localize(None).date() if pd.Timestamp(r.collected_at).tzinfo else \
            pd.Timestamp(r.collected_at).date()
        for e in body["rows"]:
            if not isinstance(e, dict):
                continue
            rows[day] = rows.get(day, 0) + 1
            for f in S.POPULATION_FIELDS:
                if f in e and e[f] is not None:
                    ok = _time_ok(e[f]) if f == "observed_at" else _count_ok(e[f])
                    if not ok:
                        bad[(day, f)] = bad.get((day, f), 0) + 1
    want = {(d, f): (n, bad.get((d, f), 0)) for d, n in rows.items() for f in S.POPULATION_FIELDS}
    assert got == want


def test_hourly_fact_matches_python(spark, odd):
    staged = S.stage_population(R.classify(read_table(spark, odd, "responses")))
    areas = read_table(spark, odd, "dim_area")
    got = {(r.area_id, r.base_date, r.base_hour): (r.base_time, r.population_total, r.area_name, r.geom)
           for r in S.hourly_population(staged, areas).collect()}
    amap = {r.area_id: r for r in areas.collect()}
    best = {}
    for r in staged.where(F.col("area_id").isNotNull()).collect():
        t = r.observed_at or r.collected_at
        local = t + dt.timedelta(hours=9)
        key = (r.area_id, local.date(), local.hour)
        rank = (-t.timestamp(), -r.collected_at.timestamp(), r.run_id, r.position)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r, t)
    want = {}
    for key, (_, r, t) in best.items():
        a = amap.get(r.area_id)
        name = a.area_name.strip() if a is not None else r.area_name
        geom = None
        if a is not None and a.lat is not None and a.lng is not None and a.lat == a.lat and a.lng == a.lng \
                and -90 <= a.lat <= 90 and -180 <= a.lng <= 180:
            geom = (a.lng, a.lat)
        want[key] = (t, r.population_total, name, geom)
    got = {k: (v[0], v[1], v[2], None if v[3] is None else (v[3].lng, v[3].lat)) for k, v in got.items()}
    assert got == want


def test_end_to_end_refresh_equals_its_steps(spark, odd):
    lake = tempfile.mkdtemp(prefix="crowdlens-lake-")
    got = staging.end_to_end_refresh(spark, odd, lake=lake).drop("loaded_at")
    classified = R.classify(read_table(spark, odd, "responses"))
    master = pop.backfill_geom(S.build_dim_place(read_table(spark, odd, "dim_place"), S.stage_places(classified)))
    fact = S.hourly_population(S.stage_population(classified), read_table(spark, odd, "dim_area"))
    want = pop.popularity_mart(master, fact).drop("loaded_at")
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
