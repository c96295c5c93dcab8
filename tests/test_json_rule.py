"""A response body counts as JSON only when all of it is one JSON value."""

import json

from pyspark.sql import functions as F

from crowdlens.functions import json as J
from crowdlens.operators.responses import classify

# Bodies made up for the test.
BODIES = ['{"a":1}', '{"a":1} junk', '{"a":1}{"b":2}', "1 2", '{"a":1,"a":2}', "1] [2", "null", "[]", "1,2",
          '1,"~end"', "", '{"a":', '"~end"', "[1],[2", '1,"~end",null', '1,"~end"],[2', "true", ' {"a": [1, 2]} ']


def _decodes(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_bodies_are_judged_as_a_json_decoder_does(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    rows = [("r", "seoul_population", str(k), 200, body, None) for k, body in enumerate(BODIES)]
    responses = spark.createDataFrame(
        rows, "run_id string, source string, name string, http_status int, body string, error string"
    ).withColumn("collected_at", F.timestamp_seconds(F.lit(0)))
    got = {row.body: row.ok for row in classify(responses).collect()}
    assert got == {body: _decodes(body) for body in BODIES}


def test_parse_gives_the_value_or_null(spark):
    df = spark.createDataFrame([('{"a":7}',), ("7 7",), (None,)], "t string")
    parsed = df.select(F.try_variant_get(J.parse(F.col("t")), "$.a", "int").alias("a")).collect()
    assert [row.a for row in parsed] == [7, None, None]
