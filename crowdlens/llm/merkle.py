"""Fingerprint documents with a Merkle tree, to test equality and to find where two versions differ.

A text's paragraphs are its lines. A paragraph is cut into spans, the tree's leaves, after certain
characters, so that an insertion changes the spans around it and not the rest of the line. A
paragraph's hash is taken over its spans' hashes, a section's over those of ``SECTION`` paragraphs,
and the root over the sections'. Equal roots mean equal texts; from unequal roots, the branches whose
hashes differ lead to the edited spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm.blocks import by_id, unused

#: A span ends after the first of these letters and digits from its 16th character on; where none comes
#: up to the 96th, after the first space or punctuation mark; and without these, after 96 characters.
SPAN = r"(?s).{15,95}?[bgwyBGWY37]|.{15,95}?[\s\p{P}]|.{1,96}"
SECTION = 8
_BLOCK = 1024


def tree(text: Column) -> Column:
    """The tree as a struct: ``root``, and arrays of ``sections``, ``paragraphs`` and ``spans``.

    The root is SHA-256 of the text's own bytes joined to the sections' hashes, so it is equal for
    equal texts only. A null text is read as an empty one, with one empty span.
    """
    text, pattern = F.coalesce(text, F.lit("")), F.lit(SPAN)
    spans = F.transform(
        F.split(text, "\n"),
        lambda line: F.transform(F.regexp_extract_all(F.concat(line, F.lit("\n")), pattern, F.lit(0)), lambda x: F.xxhash64(x)),
    )
    return _let(spans, lambda spans: _let(F.transform(spans, lambda x: F.xxhash64(x)), lambda p: _top(text, spans, p)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of the value, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _top(text: Column, spans: Column, paragraphs: Column) -> Column:
    sections = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(paragraphs) - 1) / SECTION).cast("int")),
        lambda k: F.xxhash64(F.slice(paragraphs, k * SECTION + 1, SECTION)),
    )

    def rooted(sections: Column) -> Column:
        root = F.sha2(F.concat_ws(",", F.sha2(text, 256), F.transform(sections, lambda h: h.cast("string"))), 256)
        return F.struct(root.alias("root"), sections.alias("sections"), paragraphs.alias("paragraphs"), spans.alias("spans"))

    return _let(sections, rooted)


def fingerprint(text: Column) -> Column:
    """The whole tree as one string; equal texts have equal ones.

    It has the root and, after a colon, the sections with ``/`` between them. A section is its hash and
    its paragraphs, each after a comma; a paragraph is its hash and those of its spans, each after a dot.
    """
    return _let(tree(text), _written)


def _written(of: Column) -> Column:
    def name(h: Column) -> Column:
        return F.lpad(F.hex(h), 16, "0")

    def sections(paragraphs: Column) -> Column:
        return F.transform(of.sections, lambda h, k: F.concat_ws(",", name(h), F.slice(paragraphs, k * SECTION + 1, SECTION)))

    paragraphs = F.transform(of.paragraphs, lambda h, k: F.concat_ws(".", name(h), F.transform(F.get(of.spans, k), name)))
    return F.concat_ws(":", of.root, F.array_join(_let(paragraphs, sections), "/"))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, from their fingerprints: spans in both over spans in each (0 to 1).

    All spans of a section or paragraph that both trees have are the same. Only the other branches are
    looked into, down to their spans. A branch that repeats beside itself counts once. Only equal texts
    reach 1.
    """
    def spans(branches: Column) -> Column:
        return _let(F.array_join(branches, ""), lambda x: F.length(x) - F.length(F.replace(x, F.lit("."), F.lit(""))))

    def below(branches: Column, mark: str) -> Column:
        return F.flatten(F.transform(branches, lambda x: _let(F.split(x, mark), lambda y: F.slice(y, F.lit(2), F.size(y)))))

    def compared(x: Column, y: Column, marks: list[str]) -> Column:
        """The number of spans that are the same, and of those of either side that differ."""
        both, rest = F.array_intersect(x, y), F.struct(F.array_except(x, y).alias("x"), F.array_except(y, x).alias("y"))
        if not marks:
            return _let(rest, lambda r: F.struct(F.size(both).alias("same"), (F.size(r.x) + F.size(r.y)).alias("other")))
        return _let(
            F.struct(spans(both).alias("same"), rest.alias("rest")),
            lambda r: _let(
                F.struct(below(r.rest.x, marks[0]).alias("x"), below(r.rest.y, marks[0]).alias("y")),
                lambda z: _let(
                    compared(z.x, z.y, marks[1:]), lambda c: F.struct((r.same + c.same).alias("same"), c.other.alias("other"))
                ),
            ),
        )

    def share(of: Column) -> Column:
        """Where spans only moved or repeat, the roots count as one that differs."""
        return 2 * of.same / (2 * of.same + F.greatest(of.other, F.lit(1)))

    def sections(x: Column) -> Column:
        return F.split(F.substring_index(x, ":", -1), "/")

    pair = F.struct(sections(a).alias("x"), sections(b).alias("y"))
    return F.when(a == b, F.lit(1.0)).otherwise(_let(pair, lambda p: _let(compared(p.x, p.y, [",", "[.]"]), share)))


def differing_spans(old: Column, new: Column) -> Column:
    """Where the second tree differs from the first: structs of ``paragraph`` and ``span``, from 0.

    Only paragraphs whose own hash differs are looked into. Paragraphs are compared by position.
    """
    return F.flatten(
        F.transform(
            F.filter(
                F.sequence(F.lit(0), F.size(new.paragraphs) - 1),
                lambda p: ~F.get(new.paragraphs, p).eqNullSafe(F.get(old.paragraphs, p)),
            ),
            lambda p: F.transform(
                F.filter(
                    F.sequence(F.lit(0), F.size(F.get(new.spans, p)) - 1),
                    lambda s: ~F.get(F.get(new.spans, p), s).eqNullSafe(F.get(F.get(old.spans, p), s)),
                ),
                lambda s: F.struct(p.alias("paragraph"), s.alias("span")),
            ),
        )
    )


def with_next(df: DataFrame, key: str, add: Callable[[DataFrame], DataFrame], columns: dict[str, str]) -> DataFrame:
    """The frame with what ``add`` puts on it, and these columns of the row with the next larger ``key``.

    ``columns`` maps a column to its name for the next row; after the last row comes the first. Rows
    without a key come after all others, and rows with equal keys beside each other, in any order. Rows
    are ordered inside blocks of neighbouring keys, each of bounded size, and the last row of a block
    looks to the first of the next block that has rows. The frame is shuffled as it is, before ``add``
    widens it.
    """
    cut = by_id(df, key, _BLOCK)
    own, before, after, head = cut.block, *(unused(df, name) for name in ("before", "after", "head"))
    dealt = cut.frame.repartition(own)
    order = Window.partitionBy(own).orderBy(*[F.col(c).asc_nulls_last() for c in cut.order])
    values = F.struct(*[F.col(c).alias(name) for c, name in columns.items()])
    heads = add(dealt.withColumn(before, F.lag(F.lit(1)).over(order)).where(F.col(before).isNull()))
    heads = heads.select(F.col(own).alias("next"), values.alias(head))
    heads = _next_blocks(cut.frame.select(F.col(own).alias("block")).distinct()).join(heads, "next").select(F.col("block").alias(own), head)
    rows = add(dealt).withColumn(after, F.lead(values).over(order)).join(heads, own)
    return rows.withColumn(after, F.coalesce(after, head)).select("*", f"{after}.*").drop(own, after, head, *cut.order[1:])


def _next_blocks(numbers: DataFrame) -> DataFrame:
    """Each block number with the next that occurs; after the last comes the first.

    This is one row for every thousand documents, ordered in groups of a thousand once more, so that
    what one task orders last is a millionth of the documents.
    """
    group = F.floor(F.col("block") / _BLOCK)
    inside = numbers.select("block", group.alias("g"), F.lead("block").over(Window.partitionBy(group).orderBy("block")).alias("next"))
    groups = numbers.groupBy(group.alias("g")).agg(F.min("block").alias("first"))
    all_groups = Window.orderBy("g")
    groups = groups.select("g", F.lead("first").over(all_groups).alias("following"), F.min("first").over(Window.partitionBy(F.lit(0))).alias("lowest"))
    return inside.join(groups, "g").select("block", F.coalesce("next", "following", "lowest").alias("next"))


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of an edited version of each, with their likeness.

    The edited text has its last half of characters replaced by as many first ones of the next
    document by id. A null text counts as empty.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n - half), F.col("next_text").substr(F.lit(1), half))
    pairs = with_next(
        docs,
        "doc_id",
        lambda df: df.withColumn("fingerprint", fingerprint(F.col("text"))),
        {"text": "next_text", "fingerprint": "next_fingerprint"},
    )
    return (
        pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
