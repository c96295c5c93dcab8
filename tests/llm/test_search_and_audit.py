"""SimHash groups, ranked search and the filter audit against plain Python versions of what they compute.

The documents are made up. They hold exact and near copies, repeated and missing ids, null, empty, blank and
long texts, and columns whose names the operators use themselves.
"""

import math
import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crowdlens.llm import filter_audit, lexical_search, simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, part int, print string, block string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _rows():
    pick = random.Random(8)
    vocabulary = ["".join(pick.choices("abcdeéA", k=pick.randint(1, 4))) for _ in range(150)]
    line = lambda n: " ".join(pick.choices(vocabulary, k=n))
    long = line(400).split()
    texts = [None, "", " \n\t ", "one", "One two", "İstanbul $5 ÀB x_y", line(5000), " " * 3_000_000 + "end", "ab " * 300]
    texts += [line(pick.randint(1, 120)) for _ in range(60)]
    for k in range(25):  # near copies
        near = list(long)
        near[pick.randrange(400)] = pick.choice(vocabulary)
        texts.append(" ".join(near))
    texts += pick.choices(texts, k=25)
    ids = [pick.choice([k, k, k, k + 10**14, 7, None]) for k in range(len(texts))]
    return [(i, t, pick.choice(["a", "b", "", None]), 1, "x", "y") for i, t in zip(ids, texts)]


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _fingerprint(text):
    words = WORDS.findall(_lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, ids):
    of = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and of[a] != of[b]:
            low, high = sorted((of[a], of[b]))
            of = [low if x == high else x for x in of]
    known = lambda group: [i for i, o in zip(ids, of) if o == group and i is not None]
    return [min(known(o), default=None) for o in of]


@pytest.mark.parametrize("group", [simhash.GROUP, 2])
def test_fingerprints_link_at_three_bits(docs, group):
    prints = [_fingerprint(r[1]) for r in ROWS]
    roots = _components(prints, [r[0] for r in ROWS])
    expected = Counter((r[0], f"{p:016x}", root) for r, p, root in zip(ROWS, prints, roots))
    assert Counter(map(tuple, simhash.group_by_fingerprint(docs, group).collect())) == expected


def test_variants_of_fingerprints_are_never_broadcast(spark):
    """A small table of fingerprints has very many variants, which would not fit in the driver's memory."""
    prints = spark.range(100).select(F.xxhash64("id").alias("print"), F.lit(0).cast("long").alias("key"))
    variants = simhash._variants(prints, [F.col("print"), F.shiftrightunsigned("print", 32)], 32)
    assert "Broadcast" not in simhash._meeting(variants)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("group", [simhash.GROUP, 3])
def test_all_near_fingerprints_are_connected(spark, group):
    """Many fingerprints around few centres, so that variants are shared by many."""
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(6)]
    prints = {0, (1 << 64) - 1}
    for _ in range(500):
        value = pick.choice(centres)
        for bit in pick.sample(range(64), pick.randint(0, 5)):
            value ^= 1 << bit
        prints.add(value)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    pairs = simhash.near_pairs(spark.createDataFrame([(x,) for x in signed], "print long"), group).collect()
    of = {x: x for x in signed}
    for a, b in pairs:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
        low, high = sorted((of[a], of[b]))
        of = {x: low if o == high else o for x, o in of.items()}
    expected = _components(prints, signed)
    assert len({(of[x], root) for x, root in zip(signed, expected)}) == len(set(of.values())) == len(set(expected))


def _ranked(rows, items, best=10):
    found = [Counter(TERMS.findall(_lower(r[1]))) for r in rows]
    n, total = sum(1 for f in found if f), sum(sum(f.values()) for f in found)
    frequency = Counter(t for f in found for t in f)
    out = []
    for item in sorted({i for i, _ in items}, key=str):
        terms = {t for i, text in items if i == item for t in TERMS.findall(_lower(text))}
        scores = []
        for row, f in zip(rows, found):
            score = 0
            for t in terms & set(f):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                score += weight * (10**9 * f[t] // (1000 * f[t] + 8 * (10 + 90 * sum(f.values()) * n // total)))
            if score:
                scores.append((-score, row[0] is None, row[0] or 0))
        for k, (score, missing, doc) in enumerate(sorted(scores)[:best]):
            out.append((item, k + 1, None if missing else doc, -score))
    return out


@pytest.mark.parametrize("entries", [lexical_search.BLOCK_ENTRIES, 500])
def test_search_ranks_as_full_scoring_does(spark, docs, entries):
    texts = [r[1] for r in ROWS if r[1]]
    items = [(k, " ".join(t.split()[3:40])) for k, t in enumerate(texts[8:50])]
    items += [(3, "one AND two"), (None, texts[20]), (90, None), (91, "!?"), (92, "zzz"), (93, texts[6]), (94, "end")]
    table = spark.createDataFrame([(i, t, 1.0) for i, t in items], "item_id int, text string, rank double")
    got = sorted(map(tuple, lexical_search.search(docs, table, block_entries=entries).collect()), key=lambda r: (str(r[0]), r[1]))
    assert got == _ranked(ROWS, items)


def test_intervals_settle_ties_and_short_lists():
    one, two = np.array([4, 1, 2]), np.array([0, 1])
    lists = [(one, np.array([9, 5, 5])), (two, np.array([5, 0]))]
    docs, scores = lexical_search.best_by_intervals(lists, 6, 3)
    assert (docs.tolist(), scores.tolist()) == ([4, 0, 1], [9, 5, 5])


def _audit(rows, labels):
    fails = []
    for doc, text, *_ in rows:
        text = text or ""
        words = WORDS.findall(text)
        smaller = any((t or "") == text and i is not None and (doc is None or i < doc) for i, t, *_ in rows)
        fails.append(
            {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": smaller,
            }
        )
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    out = {}
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if f[name]]
                failing = sum(f[name] for _, f in own)
                left = [x for x in left if not x[1][name]]
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in own)
                shapley[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), alone, sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_audit_counts_as_running_every_order_does(spark, docs):
    pick = random.Random(2)
    labels = [(r[0], pick.choice([0, 1, None]), pick.choice([0, 1])) for r in ROWS for _ in range(pick.randint(0, 2))]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filter_audit.audit_filters(docs, table).collect()}
    assert got == _audit(ROWS, labels)


def test_empty_tables_give_no_rows(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = docs.selectExpr("doc_id item_id", "text")
    assert simhash.group_by_fingerprint(none).count() == 0
    assert lexical_search.search(none, items).count() == lexical_search.search(docs, items.where("false")).count() == 0
    assert filter_audit.audit_filters(none, labels).count() == 0
