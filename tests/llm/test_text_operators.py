"""Each operator over small made-up documents against a plain Python version of what it computes.

The documents share passages, repeat whole rows, and include null, empty, blank and long texts, and
columns whose names the operators use themselves.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crowdlens.llm import blocks, decontamination, jaccard_join, merkle, packing, quality, substring_dedup, suffix_dedup, token_counts, tokenizers

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, block long, n_words string"


def _texts():
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(1, 5)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared = [line(40), line(60), line(14)]
    texts = [None, "", " \n\t ", "one", "One two", shared[0], shared[0], line(3000), "ab " * 300]
    for _ in range(60):
        parts = [line(pick.randint(1, 60)), pick.choice(shared), line(pick.randint(0, 30))]
        texts.append(pick.choice([" ", "\n", " \n "]).join(parts[: pick.randint(1, 3)]))
    base = line(200).split()
    for k in range(12):  # near copies
        near = list(base)
        near[k] = word()
        texts.append(" ".join(near))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k * 3, t, 1, "x") for k, t in enumerate(_texts())], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def texts():
    return {k * 3: t or "" for k, t in enumerate(_texts())}


def _sets(texts, size):
    out = {}
    for k, text in texts.items():
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        out[k] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    return out


def test_passages_of_earlier_documents_go(docs, texts):
    found = {k: WORDS.findall(t) for k, t in texts.items()}
    first = {}
    for k, w in found.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), k)
    got = {r.doc_id: r for r in substring_dedup.drop_repeats(docs, join_words=True).collect()}
    for k, w in found.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < k for j in range(i, i + 13)}
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert got[k].text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert got[k].block == 1
    spaced = {r.doc_id: r.text for r in substring_dedup.drop_repeats(docs).collect()}
    assert all(WORDS.findall(spaced[k]) == WORDS.findall(got[k].text) for k in texts)


@pytest.mark.parametrize("most", [suffix_dedup.SORTED, 3, 0])
def test_every_repeated_string_goes(docs, texts, most):
    data = {k: t.encode() for k, t in texts.items()}
    count = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    for r in suffix_dedup.remove_repeats(docs, most=most).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if count[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(r.kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), gone.sum(), (gone[:-1] > np.append(False, gone[:-2])[: len(b)]).sum())


def test_components_follow_from_all_pairs(docs, texts):
    sets, root = _sets(texts, 3), {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in texts}
    assert len(set(root.values())) < len(root) - 5


def test_one_row_of_each_group_stays_with_or_without_ids(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(60)) for x in "abcd")
    rows = [(None, a), (None, a), (None, b), (5, b + " end"), (7, c), (7, c), (7, d), (None, None), (9, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((r.doc_id, r.text) for r in jaccard_join.keep_one_of_each(df).collect())
    assert got == Counter([(None, a), (5, b + " end"), (7, c), (7, d), (None, None), (9, "")])


def test_rows_link_whatever_their_ids(spark):
    line = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(None, line), (4, line), (4, "other words here"), (None, "alone it is"), (9, line + " a"), (9, "other words here"), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard_join.link_documents(df).collect()), key=str)
    assert got == sorted([(None, 24, 4), (4, 24, 4), (4, 1, 4), (None, 1, None), (9, 25, 4), (9, 1, 4), (2, 0, 2)], key=str)


def test_tree_join_connects_like_all_pairs():
    pick = np.random.default_rng(3)
    base = [np.unique(pick.integers(0, 5000, n)).astype(np.uint64) for n in (30, 80, 300)]
    sets = [np.unique(np.append(pick.permutation(b)[pick.integers(0, 6) :], pick.integers(0, 5000, 2))).astype(np.uint64) for b in base for _ in range(90)]
    alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))
    root, want = list(range(len(sets))), list(range(len(sets)))
    for roots, pairs in (
        (root, jaccard_join.linked(sets, 90)),
        (want, [(a, b) for a in range(len(sets)) for b in range(a) if alike(sets[a], sets[b])]),
    ):
        for a, b in pairs:
            assert alike(sets[a], sets[b])
            low, high = sorted((roots[a], roots[b]))
            roots[:] = [low if r == high else r for r in roots]
    assert root == want


def test_contained_benchmark_items_are_found(spark, docs, texts):
    items = {0: texts[15], 1: "", 2: " ".join(WORDS.findall(texts[21])[100:130]), 3: "no such words in any of them", 4: None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    own, sets = _sets({k: t or "" for k, t in items.items()}, 5), _sets(texts, 5)
    want = {(d, i): len(sets[d] & s) for d in texts for i, s in own.items() if s and 100 * len(sets[d] & s) >= 80 * len(s)}
    got = {(r.doc_id, r.item_id): r.n_shared for r in decontamination.contained_items(docs, benchmark).collect()}
    assert got == want and len(want) > 2
    clean = decontamination.without_items(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {d for d, _ in want}


def test_short_items_and_odd_rows_in_decontamination(spark):
    # Made-up texts: items under five words inside long texts, repeated and missing ids, a very long text.
    filler = " ".join(f"w{i}" for i in range(60_000))
    long_item = " ".join(f"q{i}" for i in range(300))
    rows = [(1, filler + " Golden key " + filler), (1, "golden key"), (None, "a golden\tkey b"), (2, "key golden"), (3, None),
            (4, ""), (5, "start " + long_item + " end"), (6, " ".join(f"q{i}" for i in range(241))), (7, " ".join(f"q{i}" for i in range(240)))]
    docs = spark.createDataFrame([(*r, "x", k) for k, r in enumerate(rows)], "doc_id long, text string, row string, item long")
    benchmark = spark.createDataFrame([(1, "GOLDEN key"), (1, "golden KEY"), (None, long_item), (3, " "), (4, None)],
                                      "item_id long, text string")
    got = sorted(((r.doc_id or 0, r.item_id or 0, r.n_shared, r.n_shingles) for r in decontamination.contained_items(docs, benchmark).collect()))
    assert got == sorted([(1, 1, 1, 1)] * 4 + [(0, 1, 1, 1)] * 2 + [(5, 0, 296, 296), (6, 0, 237, 296)])
    clean = decontamination.without_items(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.item for r in clean.collect()} == {3, 4, 5, 8}
    assert decontamination.without_items(docs, benchmark.limit(0)).count() == len(rows)


def test_pieces_fill_sequences_without_gaps(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, length=256).collect()
    for k, text in texts.items():
        ids, at = [*encoded.encode(text, add_special_tokens=False).ids, 2], 0
        for n, r in enumerate(sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (r.length == 256 or n == 0)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256


def test_long_white_space_keeps_its_ids(spark):
    own = Tokenizer.from_file(f"{tokenizers.default_folder()}/byte_bpe_50k.json")
    texts = ["a" + " " * 1_100_000 + "b c", "\n\t" * 600_000, "x" * 300_000]
    rows = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    packed = packing.pack_documents(rows, f"{tokenizers.default_folder()}/byte_bpe_50k.json").collect()
    expected = Counter()
    for text in texts:
        ids = np.array([*own.encode(text, add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected.update((b - a, zlib.crc32(ids[a:b])) for a, b in zip(cuts, cuts[1:]))
    assert Counter((r.length, r.ids_crc32) for r in packed) == expected


def test_bins_made_from_full_ones_are_filled_again():
    pick, counts = random.Random(6), Counter()
    for _ in range(3000):
        cuts = sorted({0, 1024, *pick.sample(range(1, 1024), pick.randint(0, 4))})
        counts.update(b - a for a, b in zip(cuts, cuts[1:]))
    plan = packing.plan_bins(dict(counts), 1024)
    sizes = Counter()
    for (size, first, start, per_bin, _), after in zip(plan, [*plan[1:], (0, 0, 0, 0, 0)]):
        last = after[1] if after[0] == size else counts[size]
        for k in range((last - first) // per_bin):
            sizes[start + k] += size * per_bin
    assert sum(sizes.values()) == 3000 * 1024 and max(sizes.values()) == 1024
    assert len(sizes) <= 3003


def test_tokens_are_those_of_the_best_cut(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = tokenizers.unigram_scores(path)

    def tokens(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            cuts = [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
            best.append(max([(best[-1][0] - 25 * size, best[-1][1] + size), *cuts], key=lambda c: c[0]))
        return best[-1][1]

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    for k, text in texts.items():
        found = WORDS.findall(text)
        assert got[k] == (len(found), sum(tokens("▁" + w) for w in found))


def test_fingerprints_tell_equal_and_edited_texts(spark, docs, texts):
    prints = {r.doc_id: r.f for r in docs.select("doc_id", merkle.fingerprint(F.col("text")).alias("f")).collect()}
    assert all((prints[a] == prints[b]) == (texts[a] == texts[b]) for a in texts for b in texts)
    long = "\n".join(texts[k] for k in (27, 30, 33, 36))
    pair = spark.createDataFrame([(long, long[:-1] + "#")], "a string, b string")
    like = merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))
    row = pair.select(like.alias("near"), merkle.differing_spans(merkle.tree(F.col("a")), merkle.tree(F.col("b"))).alias("where")).first()
    assert 0.9 < row.near < 1 and [w.paragraph for w in row.where] == [long.count("\n")]


def test_likeness_counts_every_span(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("etaoinshrdlucmfwygpbvk", k=pick.randint(2, 9)))
    rows = []
    for k in range(40):
        text = "\n".join(" ".join(word() for _ in range(400)) for _ in range(1 + k % 12))
        at = pick.randrange(len(text))
        rows.append((text, text[:at] + "#" + text[at + 1 :], text[:9] + " inserted " + text[9:], "a new line\n" + text, text[: len(text) // 2]))
    rows.append(("same line\n" * 80, "same line\n" * 40, "same line\n" * 81, "same line\n" * 82, "same line\n" * 40))
    df = spark.createDataFrame(rows, "text string, changed string, inserted string, line string, half string")
    prints = df.select(*[merkle.fingerprint(df[c]).alias(c) for c in df.columns])
    got = prints.select(*[merkle.likeness(prints["text"], prints[c]).alias(c) for c in df.columns]).collect()
    assert all(r.text == 1 and max(r[1:]) < 1 for r in got)
    assert all(min(r.changed, r.inserted, r.line) > 0.93 and abs(r.half - 2 / 3) < 0.04 for r in got[:-1])


def test_next_row_wraps_around(spark):
    ids = random.Random(1).sample(range(-(10**6), 10**6), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.next for r in merkle.with_next(df, "id", lambda d: d, {"id": "next"}).collect()}
    ids.sort()
    assert got == dict(zip(ids, [*ids[1:], ids[0]]))


def _many_ids():
    most = 2**63 - 1
    near = [*range(3000), *range(10**9, 10**9 + 5 * 10**5, 250), 10**12, -most - 1, most]
    return near + [77] * 1500 + [None] * 1700


def test_blocks_are_small_whatever_the_ids(spark):
    ids = _many_ids()
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    cut = blocks.by_id(df, "id", 100)
    got = sorted((r[cut.block], r.id is None, r.id or 0) for r in cut.frame.collect())
    assert len(got) == len(ids) == cut.rows
    sizes = Counter(r[0] for r in got)
    assert max(sizes.values()) <= 200 and len(sizes) < len(ids) / 20
    assert [r[1:] for r in got] == sorted(r[1:] for r in got)
    age = dict(zip(sizes, cut.ages()(np.array(list(sizes)))))
    assert len({age[r[0]] for r in got if r[2] == 77}) == len({age[r[0]] for r in got if r[1]}) == 1


def test_next_row_with_equal_and_missing_ids(spark):
    ids = _many_ids()
    df = spark.createDataFrame(list(enumerate(ids)), "n long, id long").repartition(5)
    rows = merkle.with_next(df, "id", lambda d: d, {"n": "next"}).collect()
    after, at, seen = {r.n: r.next for r in rows}, ids.index(min(i for i in ids if i is not None)), []
    for _ in ids:
        seen.append(ids[at])
        at = after[at]
    assert seen == sorted(ids, key=lambda i: (i is None, i or 0)) and sorted(after.values()) == list(range(len(ids)))


def test_rows_of_one_id_are_not_earlier_than_each_other(spark):
    shared = " ".join(f"w{k}" for k in range(13))
    rows = [(5, shared)] * 700 + [(None, shared)] * 700 + [(5, "other")]
    got = substring_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_removed) for r in got) == {(5, 0): 701, (None, 13): 700}


def test_quality_model_tells_junk_it_never_saw_labelled(spark):
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("etaoinshr", k=pick.randint(2, 7)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(9))
    junk = lambda: pick.choice([lambda: (word() + " ") * 60, lambda: good().upper().replace(" ", "!! ")])()
    rows = [(k, junk() if k % 6 == 0 else good(), k % 6 != 0) for k in range(1200)] + [(-1, None, False), (None, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality boolean")
    model = quality.fit_quality(docs, docs.where("quality and doc_id % 2 = 0"), F.col("doc_id") % 2 == 0)
    held = quality.score_quality(docs.withColumnRenamed("quality", "good"), model)
    assert held.count() == len(rows) and held.where("quality is null").count() == 0
    right = held.where("doc_id % 2 = 1").select(((F.col("quality") >= 0.7) == F.col("good")).alias("ok")).collect()
    assert np.mean([r.ok for r in right]) > 0.97


def test_ids_that_repeat_count_once_in_fitting(spark):
    good, bad = "The old house by the river was quiet that night.", "BUY $$$ now!!! BUY $$$ now!!!"
    rows = [(1, good)] * 200 + [(1, bad)] * 5 + [(None, bad)] * 100 + [(k, bad if k % 2 else good) for k in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id = 1 or doc_id % 4 = 0").select("doc_id")
    model = quality.fit_quality(docs, labels, F.col("doc_id") % 3 != 0, sample=20)
    scores = {r.text: r.quality for r in quality.score_quality(docs, model).collect()}
    assert scores[good] > scores[bad]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    for out in (
        substring_dedup.drop_repeats(none),
        suffix_dedup.remove_repeats(none),
        jaccard_join.link_documents(none),
        decontamination.contained_items(none, none.select(F.col("doc_id").alias("item_id"), "text")),
        packing.pack_documents(none, f"{folder}/byte_bpe_50k.json"),
        token_counts.count_tokens(none, f"{folder}/piece_bpe_32k.model"),
        merkle.with_next(none, "doc_id", lambda d: d, {"text": "next"}),
    ):
        assert out.count() == 0


def test_digest_of_kept_words(spark):
    df = spark.createDataFrame([(1, "a  b\nc")], "doc_id long, text string")
    row = substring_dedup.drop_repeats(df, join_words=True).select(F.sha2("text", 256).alias("d")).first()
    assert row.d == hashlib.sha256(b"a b c").hexdigest()


def test_rows_without_ids_and_texts_without_repeats(spark):
    pick = random.Random(3)
    long = ["".join(pick.choices("abcdefgh ", k=2000)) for _ in range(3)]
    rows = [(None, "a"), (None, None), (7, long[0]), (8, long[1]), (900_000, long[2])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = suffix_dedup.remove_repeats(df)
    assert sorted(r.n_removed for r in kept.collect()) == [0] * 5
    following = merkle.with_next(df, "doc_id", lambda d: d, {"doc_id": "next"}).collect()
    assert len(following) == 5 and {r.doc_id: r.next for r in following if r.doc_id}[7] == 8


def test_without_good_or_unlabelled_texts_nothing_is_rejected(spark, docs):
    for rows, good in ((docs, docs.limit(0)), (docs.limit(0), docs.limit(0)), (docs, docs)):
        model = quality.fit_quality(rows, good, F.lit(False))
        assert {r.quality for r in quality.score_quality(docs, model).collect()} == {1.0}
    few = quality.fit_quality(docs, docs.where("doc_id = 15"), F.lit(True))
    assert all(0 <= r.quality <= 1 for r in quality.score_quality(docs, few).collect())
