"""Versioned publication: whole tables, and some parts of a table in one step."""

import tempfile

from crowdlens.sources.versions import current_version, publish, publish_parts, read_parts


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, d string, x int").selectExpr("k", "cast(d as date) d", "x")


def test_publish_parts_replaces_only_given_parts(spark):
    table = tempfile.mkdtemp(prefix="crowdlens-parts-")
    frame = lambda rows: spark.createDataFrame(rows, "k string, part int")
    rows = lambda parts=None: sorted(r.k for r in read_parts(spark, table, frame([]).drop("part").schema, parts).collect())
    assert rows() == []
    publish_parts(frame([("a", 1), ("b", 2), ("c", 3)]), table, "part", [1, 2, 3])
    before = read_parts(spark, table, frame([]).drop("part").schema)
    publish_parts(frame([("d", 2), ("e", 2)]), table, "part", [2, 3])  # part 3 has no rows left
    assert rows() == ["a", "d", "e"] and rows([2]) == ["d", "e"]
    assert before.count() == 3  # a reader that began earlier still sees the table as it was

def test_newest_committed_version_wins(spark):
    table = tempfile.mkdtemp(prefix="crowdlens-t-") + "/t"
    first = publish(_frame(spark, [("a", "2024-01-01", 1)]), table)
    second = publish(_frame(spark, [("b", "2024-01-01", 2)]), table)
    assert current_version(spark, table).endswith(second.rsplit("/", 1)[1])
    assert first != second
