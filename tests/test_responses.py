"""Collection edge cases: first hit id, failure isolation, run status, archive
keys, percent-encoding and credential scrubbing."""

import datetime as dt
import json
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from crowdlens.operators import responses as R
from crowdlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 9, 5, 7)


def _responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["responses"])


@pytest.mark.parametrize("body,expected", [
    ('{"places":[{"id":"a"},{"id":"b"}]}', "a"),
    ("{}", None),
    ('{"places":[]}', None),
    ('{"places":[{"x":1},{"id":"b"}]}', None),
    ('{"places":[{"id":7}]}', None),
    ('{"places":{"id":"a"}}', None),
])
def test_first_place_id(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(R.first_place_id(F.col("body")).alias("id")).first().id == expected


def test_failures_are_isolated_and_described(spark):
    # Made-up responses and a made-up key in the URL, for the test.
    rows = [
        ("r1", "google_places", "q1", T0, 200, '{"places":[{"id":"a"}]}', None),
        ("r1", "google_places", "q2", T0, 404, "not found", None),
        ("r1", "seoul_population", "a1", T0, 500, '{"error":"x"}', None),
        ("r1", "seoul_population", "a2", T0, None, None,
         "Read timed out. url=http://api.example.invalid:8088/SECRETKEY123/json/x and more"),
        ("r1", "seoul_population", "a3", T0, 200, "<x>", None),
        ("r1", "seoul_population", "a4", T0, 200, '{"error":"quota"}', None),
        ("r1", "google_places", "q3", T0, 200, "[]", None),
        ("r1", "google_places", "q3", T0, 200, "[]", None),
    ]
    c = R.classify(_responses(spark, rows))
    errors = {r.name: r.error for r in c.where(~F.col("ok")).collect()}
    assert errors == {
        "q2": "HTTP 404",
        "a1": "HTTP 500",
        "a2": "Read timed out. url=<url> and more",
        "a3": "invalid JSON",
        "q3": "unexpected payload",
    }
    assert "SECRETKEY123" not in json.dumps(errors)
    ok = {r.name for r in c.where("ok").collect()}
    assert ok == {"q1", "a4"}
    places = R.place_search_raw(c).collect()
    assert [(r.query, r.place_id, r.source) for r in places] == [("q1", "a", "google_places_text_search")]
    pop = R.population_raw(c).collect()
    assert [(r.area_name, r.raw_json) for r in pop] == [("a4", '{"error":"quota"}')]


@pytest.mark.parametrize("statuses,code", [((200, 200), 200), ((200, 500), 207), ((500, 503), 207)])
def test_run_status(spark, statuses, code):
    rows = [("r", "seoul_population", f"a{i}", T0 + dt.timedelta(seconds=i), s, "{}", None)
            for i, s in enumerate(statuses)]
    report = R.run_report(R.classify(_responses(spark, rows))).first()
    assert report.status_code == code
    assert len(report.errors) == sum(1 for s in statuses if s >= 400)


def test_archive_key(spark):
    df = spark.createDataFrame([("seoul_population", "명동 관광특구", T0)], "source string, name string, collected_at timestamp")
    key = df.select(R.archive_key(F.col("source"), F.col("name"), F.col("collected_at")).alias("k")).first().k
    assert key == "raw/source=seoul_population/date=2024-01-01/hour=09/명동_관광특구-20240101T090507Z.json"


@pytest.mark.parametrize("name", ["a b/c~d*e+f·", "명동 관광특구", "광화문·덕수궁", "x_y.z-w"])
def test_percent_encoding_matches_python_quote(spark, name):
    df = spark.createDataFrame([(name,)], "name string")
    got = df.select(R.percent_encode_path(F.col("name")).alias("p")).first().p
    assert got == quote(name)


def test_request_plan_has_no_credentials(spark):
    targets = spark.createDataFrame([("google_places", "강남역 서울"), ("google_places", "강남역 서울"),
                                     ("seoul_population", "명동 관광특구"), ("other", "x")], "source string, name string")
    rows = {r.source: r for r in R.request_plan(targets).collect()}
    assert set(rows) == {"google_places", "seoul_population"}
    g, s = rows["google_places"], rows["seoul_population"]
    assert (g.method, g.path) == ("POST", "v1/places:searchText")
    assert json.loads(g.request_body) == {"textQuery": "강남역 서울", "languageCode": "ko", "regionCode": "KR"}
    assert s.method == "GET" and s.path == "json/citydata_ppltn/1/5/" + quote("명동 관광특구")
    assert s.request_body is None and s.field_mask is None
