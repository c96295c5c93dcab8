"""URL rules and WARC archives over small made-up pages, against plain Python versions."""

import hashlib
import random

from pyspark.sql import functions as F

from crowdlens.llm import url_filter, warc
from crowdlens.llm.storage import new_folder


def test_longest_fitting_rule_decides(spark):
    pick = random.Random(2)
    hosts = ["com", "example.com", "www.example.com", "a.example.com", "ample.com", "net", "x.net", "COM", "example.com."]
    paths = ["", "/", "/en", "/en/", "/en/x?q#f", "/fr/a/b", "?q=/en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no address", "x://y://z/en/", "http:///en/"]
    rules = [(pick.choice(["allow", "block"]), h + p) for h in hosts[:7] for p in ("/", "/en/", "/fr/a") if pick.random() < 0.5]
    df = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, verdict string")
    for row in url_filter.judge_urls(df, url_filter.rule_table(spark, rules), default="none").collect():
        rest = (row.url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [
            (len(rule), rule, verdict)
            for verdict, rule in rules
            for h, p in [(rule[: rule.index("/")], rule[rule.index("/") :])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        _, rule, verdict = max(fits, default=(0, None, "none"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_archives_give_back_what_was_written(spark):
    long = "é" * 700
    pages = [(1, "http://a.b/\nx", long), (2, None, long), (3, "u", None), (4, "v", "WARC/1.1\r\n\r\n\r\n é" * 99 + "\r\n"),
             (5, "w", "short"), (6, "w", "short"), (7, "z", "\r\n\r\n"), (8, "http://B.a/", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = warc.write_archive(df, new_folder(spark), F.timestamp_seconds("page_id"))
    got = {r.page_id: r for r in warc.read_archive(spark, archive).collect()}
    for k, _, html in pages:
        data = (html or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[k].record_type, got[k].refers_to) == (("revisit", 8) if k in (1, 2) else ("response", None))
        assert got[k].html == (None if k in (1, 2) else html or "")
    index = warc.capture_index(warc.read_archive(spark, archive)).collect()
    assert [r.page_id for r in index] == [r.page_id for r in sorted(index, key=lambda r: (r.url_key, r.captured, r.page_id))]
    assert len(index) == len(pages)


def test_each_page_has_a_record_whatever_its_id(spark):
    """Ids that repeat with other payloads, are missing, or are too large for a date."""
    a, b = "a" * 1200, "b" * 1200
    pages = [(5, a), (5, "small"), (9, a), (None, a), (7, b), (7, a), (10**14, b), (None, None), (3, a), (3, a), (-4, "x")]
    df = spark.createDataFrame([(k, f"http://h/{i}", t) for i, (k, t) in enumerate(pages)], "page_id long, url string, html string")
    archive = warc.write_archive(df, new_folder(spark), F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 37))))
    got = {r.url: r for r in warc.capture_index(warc.read_archive(spark, archive)).collect()}
    refers = [9, None, None, 9, 10**14, 9, None, None, 9, 9, None]
    assert len(got) == len(pages)
    for i, ((k, t), of) in enumerate(zip(pages, refers)):
        r = got[f"http://h/{i}"]
        assert (r.page_id, r.refers_to, r.record_type) == (k, of, "response" if of is None else "revisit")
        assert r.payload_digest == hashlib.sha1((t or "").encode()).hexdigest()
    none = warc.write_archive(df.where("false"), new_folder(spark), F.current_timestamp())
    assert warc.capture_index(warc.read_archive(spark, none)).count() == 0


def test_loser_tree_merges_runs():
    pick = random.Random(4)
    for _ in range(300):
        runs = [sorted(pick.choices(range(9), k=pick.randint(0, 5))) for _ in range(pick.randint(1, 9))]
        keys, bounds = [x for run in runs for x in run], [0]
        for run in runs:
            bounds.append(bounds[-1] + len(run))
        assert [keys[k] for k in warc.merge_runs(keys, bounds)] == sorted(keys)
