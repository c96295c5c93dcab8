"""Match places to areas by normalised name: exact, then containment, then a
small edit distance.

Names are normalised to a matching key (NFKC, lower case, no white space,
punctuation or symbols).  Candidates come only from equi-joins:

* exact: the keys are equal;
* containment: substrings of one key, of the lengths the other side has,
  joined on equality with the other key;
* edit distance at most ``k``: split each area key into ``k + 1`` segments; a
  key within ``k`` edits keeps at least one segment intact, so joining place
  substrings to segments finds every candidate (pigeonhole).  Area keys shorter
  than ``k + 1`` are matched through place-key lengths instead.

Candidates are then checked exactly with ``levenshtein`` and the best one per
place is picked by a ``min_by`` aggregate; places without a match are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.text import name_key


def _substrings(key: Column, lengths: list[int]) -> Column:
    """Every substring of ``key`` whose length is in ``lengths``."""
    parts = [F.when(F.length(key) >= n,
                    F.transform(F.sequence(F.lit(1), F.length(key) - n + 1), lambda i: F.substring(key, i, n)))
             .otherwise(F.array().cast("array<string>"))
             for n in sorted(set(lengths)) if n > 0]
    if not parts:
        return F.array().cast("array<string>")
    return F.array_distinct(F.flatten(F.array(*parts)))


def _segments(key: Column, k: int) -> Column:
    """``key`` cut into ``k + 1`` contiguous, nearly equal, non-empty segments."""
    n = F.length(key)
    base = F.floor(n / (k + 1)).cast("int")
    rem = (n % (k + 1)).cast("int")

    def seg(i):
        start = i * base + F.least(i, rem) + 1
        size = base + F.when(i < rem, 1).otherwise(0)
        return F.substring(key, start, size)

    return F.transform(F.sequence(F.lit(0), F.lit(k)), seg)


def match_names(places: DataFrame, areas: DataFrame, max_distance: int = 2) -> DataFrame:
    """Best area per distinct ``(place_id, display_name)``."""
    k = int(max_distance)
    p = (places.select("place_id", "display_name").distinct()
         .withColumn("pk", name_key(F.col("display_name"))).persist())
    a = (areas.select("area_id", "area_name")
         .withColumn("ak", name_key(F.col("area_name"))).persist())

    cand_cols = ["place_id", "display_name", "area_id", "area_name", "ak"]
    exact = (p.join(a, p.pk == a.ak)
             .select(*[p[c] if c in ("place_id", "display_name") else a[c] for c in cand_cols],
                     F.lit(1).alias("kind"), F.lit(None).cast("int").alias("distance")))

    area_lengths = [r[0] for r in a.select(F.length("ak")).distinct().collect() if r[0]]
    place_lengths = [r[0] for r in p.select(F.length("pk")).distinct().collect() if r[0]]
    p_sub = p.where(F.length("pk") > 0).select("place_id", "display_name", "pk",
                                               F.explode(_substrings(F.col("pk"), area_lengths)).alias("sub"))
    a_in_p = (p_sub.join(a.where(F.length("ak") > 0), F.col("sub") == F.col("ak"))
              .select("place_id", "display_name", "area_id", "area_name", "ak"))
    a_sub = a.where(F.length("ak") > 0).select("area_id", "area_name", "ak",
                                               F.explode(_substrings(F.col("ak"), place_lengths)).alias("sub"))
    p_in_a = (a_sub.join(p.where(F.length("pk") > 0), F.col("sub") == F.col("pk"))
              .select("place_id", "display_name", "area_id", "area_name", "ak"))
    contains = (a_in_p.unionByName(p_in_a).distinct()
                .select(*cand_cols, F.lit(2).alias("kind"), F.lit(None).cast("int").alias("distance")))

    long_a = a.where(F.length("ak") >= k + 1)
    segs = long_a.select("area_id", "area_name", "ak", F.explode(_segments(F.col("ak"), k)).alias("seg"))
    seg_lengths = [r[0] for r in segs.select(F.length("seg")).distinct().collect() if r[0]]
    p_seg = p.select("place_id", "display_name", "pk", F.explode(_substrings(F.col("pk"), seg_lengths)).alias("seg"))
    by_segment = p_seg.join(segs, "seg").select("place_id", "display_name", "pk", "area_id", "area_name", "ak")
    short_a = (a.where(F.length("ak") < k + 1)
               .select("area_id", "area_name", "ak",
                       F.explode(F.sequence(F.lit(0), F.length("ak") + k)).alias("plen")))
    by_length = (p.withColumn("plen", F.length("pk")).join(short_a, "plen")
                 .select("place_id", "display_name", "pk", "area_id", "area_name", "ak"))
    edit = (by_segment.unionByName(by_length).distinct()
            .withColumn("distance", F.levenshtein("pk", "ak"))
            .where(F.col("distance") <= k)
            .select(*cand_cols, F.lit(3).alias("kind"), "distance"))

    candidates = exact.unionByName(contains).unionByName(edit)
    order = F.struct("kind", F.coalesce("distance", F.lit(0)).alias("d"), (-F.length("ak")).alias("len"), "area_id")
    best = (candidates.groupBy("place_id", "display_name")
            .agg(F.min_by(F.struct("area_id", "area_name", "kind", "distance"), order).alias("b")))
    kind_name = F.when(F.col("b.kind") == 1, "exact").when(F.col("b.kind") == 2, "contains").when(
        F.col("b.kind") == 3, "edit")
    return (p.select("place_id", "display_name").join(best, ["place_id", "display_name"], "left")
            .select("place_id", "display_name", F.col("b.area_id").alias("area_id"),
                    F.col("b.area_name").alias("area_name"), kind_name.alias("match_kind"),
                    F.col("b.distance").cast("int").alias("distance")))
