"""Staging rules checked against a plain-Python reading of the same payloads."""

import datetime as dt
import json
import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from crowdlens.operators import responses as R
from crowdlens.operators import staging as S
from crowdlens.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2024, 1, 1, 15, 0)


def _count(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str):
        m = re.fullmatch(r"\s*(-?[0-9]+)\s*", v, flags=re.ASCII)
        if m and -2**63 <= int(m.group(1)) < 2**63:
            return int(m.group(1))
    return None


def _observed(v):
    if not isinstance(v, str):
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})", v):
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", v):
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M") - dt.timedelta(hours=9)
    return None


def _python_stage(pdf):
    out = []
    for r in pdf.itertuples():
        if r.source != "seoul_population" or r.http_status is None or pd.isna(r.http_status):
            continue
        if not 100 <= r.http_status <= 399 or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("rows"), list):
            continue
        for i, e in enumerate(body["rows"]):
            if not isinstance(e, dict):
                continue
            name = e.get("area_name")
            out.append((r.run_id, r.collected_at, r.name, i,
                        e.get("area_id") if isinstance(e.get("area_id"), str) else None,
                        unicodedata.normalize("NFC", name).strip() if isinstance(name, str) else None,
                        _observed(e.get("observed_at")),
                        *[_count(e.get(c)) for c in ("population_total", "max_population", "age_60_plus")]))
    return out


def test_stage_population_matches_python(spark, odd):
    responses = read_table(spark, odd, "responses").dropDuplicates(R.RESPONSE_KEY)
    pdf = responses.toPandas()
    want = _python_stage(pdf)
    got = (S.stage_population(R.classify(responses))
           .select("run_id", "collected_at", "request_name", "position", "area_id", "area_name", "observed_at",
                   "population_total", "max_population", "age_60_plus").collect())
    norm = lambda rows: sorted((tuple(None if (isinstance(x, float) and x != x) else x for x in r) for r in rows),
                               key=repr)
    got_rows = norm([tuple(r) for r in got])
    want_rows = norm([(a, pd.Timestamp(b).to_pydatetime().replace(tzinfo=None), *rest) for a, b, *rest in want])
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows


def test_hourly_fact_keeps_last_poll_in_local_hour(spark):
    staged_rows = [("r1", T0 + dt.timedelta(minutes=10 * i), "a", i, "ar1", " 명동 ", None, "busy", None,
                    *[100 + i] * 11) for i in range(6)]
    cols = ["run_id", "collected_at", "request_name", "position", "area_id", "area_name", "observed_at",
            "congestion_level", "congestion_message", *S.COUNT_COLUMNS]
    staged = spark.createDataFrame(staged_rows, ", ".join(
        [f"{c} {t}" for c, t in zip(cols[:9], ["string", "timestamp", "string", "int", "string", "string",
                                              "timestamp", "string", "string"])] + [f"{c} bigint" for c in cols[9:]]))
    areas = spark.createDataFrame([("ar1", " 명동", 37.5, 127.0)], SCHEMAS["dim_area"])
    fact = S.hourly_population(staged, areas, dt.datetime(2024, 1, 2)).collect()
    assert len(fact) == 1
    row = fact[0]
    assert (row.base_date, row.base_hour) == (dt.date(2024, 1, 2), 0)
    assert row.population_total == 105 and row.area_name == "명동"
    assert (row.geom.lng, row.geom.lat) == (127.0, 37.5)


def test_staging_parses_a_payload_once(spark):
    # A payload made up for this test.
    body = '{"rows": [{"area_id": "A", "observed_at": "2026-03-02T10:00:00Z", "population_total": " 12 "}, 5]}'
    judged = spark.createDataFrame([("r", "seoul_population", "A", body, True)],
                                   "run_id string, source string, name string, body string, ok boolean")
    staged = S.stage_population(judged.withColumn("collected_at", F.current_timestamp()))
    assert [(r.area_id, r.position, r.population_total) for r in staged.collect()] == [("A", 0, 12)]
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1
