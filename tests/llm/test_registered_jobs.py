"""Whole jobs over a folder of tables: edited fingerprints, quality scores and the corpus pipeline.

The tables are made up: prose with copies, shared passages, benchmark items and junk, null and blank texts, and
columns whose names the operators use themselves.
"""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdlens.llm import merkle, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, row int, block long"


def _prose(pick, n):
    words = ["river", "old", "house", "the", "a", "was", "quiet", "night", "and", "walked", "slowly", "home", "light", "under", "trees"]
    out = []
    while n > 0:
        k = min(n, pick.randint(6, 14))
        line = " ".join(pick.choice(words) + pick.choice(["", "s", "ly", "er", "en"]) for _ in range(k))
        out.append(line.capitalize() + ".")
        n -= k
    return " ".join(out)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    pick = random.Random(1)
    item, passage = _prose(pick, 30), _prose(pick, 70)
    texts = [_prose(pick, pick.randint(80, 250)) for _ in range(150)]
    good = set(range(150))
    texts += [texts[3], texts[3] + " End.", f"{_prose(pick, 60)} {item} {_prose(pick, 60)}"]
    texts += [f"{_prose(pick, 90)} {passage} {_prose(pick, 20)}" for _ in range(3)]
    texts += ["$$$ BUY NOW | " * pick.randint(5, 60) + "#" * pick.randint(1, 50) for _ in range(100)]
    texts += [None, "", " \n", " " * 300_000]
    rows = [(k, t, "en", "s", len(t or ""), "x", 1, 2) for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k in good), 0) for k in range(len(texts)) if k % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {k: t or "" for k, t in enumerate(texts)}


def test_edited_texts_take_from_the_next_document(spark, tables):
    folder, texts = tables
    got = {r.doc_id: r for r in merkle.fingerprint_edits(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        half, following = len(text) // 2, texts[(k + 1) % len(texts)]
        edited = text[: len(text) - half] + following[:half]
        assert (got[k].n_chars, got[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[k].near_edited == 1) == (edited == text) or not text
        assert 0 <= got[k].near_edited <= 1 and 0 <= got[k].near_next <= 1
    assert got[3].fingerprint == got[150].fingerprint != got[4].fingerprint


def test_held_out_labels_change_no_score(spark, tables, tmp_path):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    flipped = labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    one, two = ({r.doc_id: r for r in quality.document_quality(spark, x).collect()} for x in (folder, str(tmp_path)))
    right = 0
    for k in texts:
        assert one[k].held_out == (zlib.crc32(str(k).encode()) % 4 == 2)
        assert one[k].predicted == int(one[k].score >= 0.7)
        assert one[k].score == pytest.approx(two[k].score)
        right += one[k].predicted == int(k < 156)
    assert right > 0.95 * len(texts)


def test_each_stage_takes_out_what_it_is_for(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/after/{k}")
        docs = spark.read.parquet(f"{folder}/after/{k}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or k == len(corpus_pipeline.STAGES) - 1
    good, single, cut, clean, packed = kept
    assert len(good & set(range(150))) > 140 and not good & set(range(170, 256))
    assert len(single & {3, 150, 151}) == 1 and good - single <= {3, 150, 151}
    assert cut == single
    assert single - clean == {152} & single
    assert packed == clean
    passages = spark.read.parquet(f"{folder}/after/2").where("doc_id between 153 and 155").collect()
    assert all(r.n_chars == len(r.text) for r in passages)
    assert {r.doc_id for r in passages if len(r.text) < len(texts[r.doc_id])} == {154, 155}


def test_stages_take_an_empty_table(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
