"""Allow or block web addresses by host and path rules, as a sort-merge range join.

A host is written with its labels reversed (``www.example.com`` becomes ``com.example.www.``), so a
rule's host and all its subdomains are one interval of the sorted keys, and two intervals are nested
or apart. A sweep over the sorted keys opens each rule where its interval starts. The rule opened
last carries the stack of rules around it; those of them that still hold at a page are the ones
whose key the page's key starts with. Among these the longest rule whose path the page's path starts
with decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends each host label in a key. It sorts before every character of a host.
_END = "\x01"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for null or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each with its end mark."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END), F.lit(_END))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, host and path) as a table of ``rule`` and ``verdict``."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for verdict, rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``, by its ``url``.

    ``rules`` has ``rule``, a host followed by a path such as ``example.com/en/``, and ``verdict``. A
    rule holds for its host and all subdomains, for paths that start with its own; the longest such
    rule wins, and of repeated rules the smallest verdict. Where none holds, or the address is null
    or has no ``://``, ``rule`` is null and ``verdict`` is ``default``. Columns of these four names are
    replaced; other columns stay. Rules that are null are left out.

    The pages are dealt at random into as many sweeps as the session has shuffle partitions, each
    with all the rules, so a host that most pages share is no one task's load.
    """
    sweeps = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = split_url(F.col("url"))
    pages = urls.select(
        F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"), (F.rand(7) * sweeps).cast("int").alias("sweep")
    ).withColumn("key", host_key(F.col("host")))
    opened = _stacks(rules).select(
        F.lit(None).cast(pages.schema["page"].dataType).alias("page"),
        F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"),
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"),
        "key",
        "stack",
    )
    order = Window.partitionBy("sweep").orderBy("key", F.col("page").isNotNull())
    swept = (
        opened.unionByName(pages, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(order))
        .where("page is not null")
    )
    holds = F.filter("stack", lambda r: F.col("key").startswith(r.key) & F.col("path").startswith(r.path))
    best = F.array_max(F.transform(holds, lambda r: F.struct(F.length(r.rule).alias("n"), r.rule.alias("rule"), r.verdict.alias("verdict"))))
    return swept.withColumn("best", best).select(
        "page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def _stacks(rules: DataFrame) -> DataFrame:
    """For each host that rules name, all rules of that host and of the hosts around it."""
    cut = F.instr("rule", "/")
    host = F.when(cut > 0, F.expr("substring(rule, 1, instr(rule, '/') - 1)")).otherwise(F.col("rule"))
    path = F.when(cut > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise(F.lit(""))
    named = (
        rules.where("rule is not null")
        .groupBy("rule")
        .agg(F.min("verdict").alias("verdict"))
        .select(host_key(F.translate(host, _UPPER, _LOWER)).alias("key"), path.alias("path"), "rule", "verdict")
    )
    labels = F.split("key", _END)
    around = named.select("key").distinct().select(
        "key",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(labels) - 1),
                lambda n: F.concat(F.array_join(F.slice(labels, 1, n), _END), F.lit(_END)),
            )
        ).alias("outer"),
    )
    entries = named.select(F.col("key").alias("outer"), F.struct("key", "path", "rule", "verdict").alias("entry"))
    return around.join(entries, "outer").groupBy("key").agg(F.collect_list("entry").alias("stack"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every address in the ``pages`` table."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).drop("url")
