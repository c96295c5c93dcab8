"""Write captured pages as WARC archives, read them back, and index them by address and time.

Archives are written and read by Spark's own text source: a record ends with two line breaks, which
is the separator between the rows, and each record opens with lines that no payload can contain,
since they name the archive by a random id. So payloads may hold anything, other records included.

A payload that several captures share is stored once; the other captures refer to it. The index is
an external merge: every reader sorts the captures it has read into a run, and for each range of
addresses a loser tree merges the runs' parts, so that the histories of all addresses come out in one
global order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.storage import new_folder, stored

#: Payloads of fewer bytes are always stored in full.
SMALLEST_SHARED = 1000
#: Most records in one file, so that a reader's work is bounded.
FILE_RECORDS = 20_000

_END = "\r\n\r\n"


class Archive(NamedTuple):
    """A folder of WARC files and the lines that open each record."""

    folder: str
    opening: str


def write_archive(pages: DataFrame, folder: str, captured: Column) -> Archive:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder.

    ``captured`` is the time of a capture. The payload is the html in UTF-8; null is an empty one. Of
    captures with equal payloads of ``SMALLEST_SHARED`` bytes or more, the one with the largest
    ``page_id`` is a response and the others, those without an id included, are revisits that refer to
    it. Rows that share the largest id are all responses, and so are all rows where none has an id.
    Smaller payloads are responses too. Every row has a record, whatever ids repeat. A missing address
    or time is left out of its record, and line breaks inside an address are percent-encoded.
    """
    pages = pages.select("page_id", "url", "html", captured.alias("captured"))
    size, digest = _payload(F.coalesce("html", F.lit("")))
    # Small payloads, which nothing refers to, are spread by their address.
    payload = F.when(size >= SMALLEST_SHARED, F.col("digest")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    pages = pages.withColumn("digest", digest).withColumn("payload", payload)
    largest = pages.select("payload", "page_id").where(F.length("payload") == 40).groupBy("payload").agg(F.max("page_id").alias("largest"))
    name = pages.sparkSession.range(1).select(F.expr("uuid()")).first()[0]
    opening = f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{name}>\r\n"
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(_END))
    block = F.when(F.col("of").isNull(), F.concat(header, F.coalesce("html", F.lit("")))).otherwise(header)
    lines = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(F.col("of").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("of"), F.lit(">")),
        F.when(F.col("of").isNotNull(), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    (
        pages.join(largest, "payload", "left")
        .withColumn("of", F.when(~F.col("largest").eqNullSafe(F.col("page_id")), F.col("largest")))
        .select(F.concat(F.lit(opening), lines, F.lit(_END), block).alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", FILE_RECORDS)
        .text(folder)
    )
    return Archive(folder, opening)


def _payload(text: Column) -> tuple[Column, Column]:
    """Size in bytes and SHA-1 of a text in UTF-8."""
    return F.octet_length(text).cast("long"), F.sha1(F.encode(text, "UTF-8"))


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """The archive's records: ``page_id``, ``url``, ``captured``, ``record_type``, ``refers_to``, ``html``,
    and ``payload_bytes`` and ``payload_digest`` of the full payload.

    For responses these two are taken from the payload as read; a revisit has no ``html``, and they
    come from its header. An empty archive gives no rows.
    """
    rows = spark.read.option("lineSep", archive.opening).text(archive.folder).where("value <> ''")
    cut = F.instr("value", _END)
    rows = rows.select(
        F.col("value").substr(F.lit(1), cut).alias("header"), F.col("value").substr(cut + len(_END), F.length("value")).alias("rest")
    )
    cut = F.instr("rest", _END)
    body = F.col("rest").substr(cut + len(_END), F.length("rest") - cut - 2 * len(_END) + 1)
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    number = lambda name: F.regexp_extract(field(name), r"<urn:page:(-?\d+)>", 1)
    response = F.col("record_type") == "response"
    parsed = rows.select(
        F.nullif(number("WARC-Record-ID"), F.lit("")).cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.to_timestamp(field("WARC-Date"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
        field("WARC-Type").alias("record_type"),
        F.nullif(number("WARC-Refers-To"), F.lit("")).cast("long").alias("refers_to"),
        F.regexp_extract(F.col("rest").substr(F.lit(1), cut), r"Content-Length: (\d+)", 1).cast("long").alias("said_bytes"),
        F.regexp_extract(field("WARC-Payload-Digest"), "sha1:(.*)", 1).alias("said_digest"),
        body.alias("html"),
    )
    size, digest = _payload(F.col("html"))
    return parsed.select(
        "page_id",
        "url",
        "captured",
        "record_type",
        "refers_to",
        F.when(response, F.col("html")).alias("html"),
        F.when(response, size).otherwise(F.col("said_bytes")).alias("payload_bytes"),
        F.when(response, digest).otherwise(F.col("said_digest")).alias("payload_digest"),
    )


def url_key(url: Column) -> Column:
    """An address as archives sort it: the host's labels from last to first, then the rest, all in lower case."""
    part = lambda k: F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"(?s)^(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)(.*)$", k)
    return F.concat(F.array_join(F.reverse(F.split(part(1), r"\.")), ","), F.lit(")"), part(2))


def capture_index(records: DataFrame) -> DataFrame:
    """All columns of ``records`` but ``html``, in the order of their addresses' keys and times of capture.

    Adds ``url_key``. Captures of one address at one time are ordered by ``page_id``, nulls first.
    """
    order = ["url_key", "captured", "page_id"]
    entries = stored(
        records.drop("html")
        .withColumn("url_key", url_key(F.col("url")))
        .withColumn("run", F.spark_partition_id())
        .sortWithinPartitions(*order)
    )
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = entries.repartitionByRange(parts, *order).sortWithinPartitions("run", *order)
    return dealt.mapInArrow(_merged, dealt.schema).drop("run")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range; each run's part comes in one piece and in order."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    least = lambda x: (x is not None, x)
    keys = [
        (key, least(time), least(page))
        for key, time, page in zip(*(table[c].to_pylist() for c in ("url_key", "captured", "page_id")))
    ]
    runs = table["run"].to_pylist()
    starts = [k for k in range(len(runs)) if not k or runs[k] != runs[k - 1]]
    yield from table.take(pa.array(merge_runs(keys, [*starts, len(keys)]), pa.int64())).to_batches()


def merge_runs(keys: list, bounds: list[int]) -> list[int]:
    """Positions of ``keys`` in ascending order, where each stretch between two bounds is ascending.

    A loser tree: every inner node keeps the run that lost there, so the next smallest key is found by
    replaying only the winner's path to the root.
    """
    runs = len(bounds) - 1
    at = list(bounds[:-1])

    def before(a: int, b: int) -> bool:
        if at[a] == bounds[a + 1] or at[b] == bounds[b + 1]:
            return at[a] < bounds[a + 1]
        return (keys[at[a]], a) < (keys[at[b]], b)

    winners, losers = [0] * runs + list(range(runs)), [0] * runs
    for node in range(runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if runs > 1 else 0
    out = []
    while len(out) < len(keys):
        out.append(at[winner])
        at[winner] += 1
        node = (winner + runs) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    return out


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The capture index of the ``pages`` table, after a round trip through WARC archives.

    Page ids count up in the order of capture, so they stand for its time in seconds. Those beyond the
    range of dates start over from 1970.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet")
    archive = write_archive(pages, new_folder(spark), F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 37))))
    return capture_index(read_archive(spark, archive)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )
