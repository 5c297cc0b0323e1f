"""Record linkage: find records of different dumps that describe the same thing.

Records are compared only where they share a key: a code, a label with or without a date,
or an IRI that both are already linked to.  A key speaks for a pair only if no other record
of either dump has it, so a label that thousands share pairs nobody by itself, while
together with a date it may.  That also keeps the work in proportion: a key gives at most
one pair for each two dumps, however many records have it.

Publishers write labels their own way.  A label is therefore known by its letters in
alphabetical order, without regard to case, spacing and word order; the same letters short
of one stand for a lost letter.  The pairs found are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import vocab as V
from ..session import cut_lineage

_RECORD = ["dump_id", "iri"]
#: What agreement says for a pair, and what different codes or dates say against it.
_POINTS = {"links": 8, "codes": 6, "dates": 3, "words": 3, "near": 2}
_AGAINST = {"codes": 5, "dates": 4}


def _words(text: Column) -> Column:
    """Words in alphabetical order, lower-cased, without punctuation."""
    return F.array_sort(F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != ""))


def records(t: DataFrame, labels: Sequence[str], codes: Sequence[str], dates: Sequence[str]) -> DataFrame:
    """Each IRI subject with its words per label, codes and dates, each as a list of distinct values."""
    def values(properties, value):
        return F.array_sort(F.collect_set(F.when(F.col("p").isin(*properties) & (F.col("o_kind") == "literal"), value)))

    code = F.nullif(F.regexp_replace(F.lower("o"), r"[^\p{L}\p{N}]+", ""), F.lit(""))
    date = F.nullif(F.regexp_extract("o", r"^\s*(-?\d{4,}-\d\d-\d\d)", 1), F.lit(""))
    words = F.when(F.size(_words(F.col("o"))) > 0, _words(F.col("o")))
    return (t.where((F.col("s_kind") == "iri") & F.col("p").isin(*labels, *codes, *dates))
            .groupBy("dump_id", F.col("s").alias("iri"))
            .agg(values(labels, words).alias("words"), values(codes, code).alias("codes"), values(dates, date).alias("dates")))


def known_links(t: DataFrame, same: str = V.OWL_SAMEAS) -> DataFrame:
    """Links between IRIs of any dumps, each in both directions: (iri, other)."""
    links = t.where((F.col("p") == same) & (F.col("s_kind") == "iri") & (F.col("o_kind") == "iri") & (F.col("s") != F.col("o")))
    both = F.explode(F.array(F.struct(F.col("s").alias("iri"), F.col("o").alias("other")),
                             F.struct(F.col("o").alias("iri"), F.col("s").alias("other"))))
    return links.select(both.alias("link")).select("link.*").distinct()


def _keys(found: DataFrame, links: DataFrame) -> DataFrame:
    """(dump_id, iri, key, short): keys of every record; ``short`` ones lack a letter."""
    labels = found.select(*_RECORD, "dates", F.explode("words").alias("w")).select(
        *_RECORD, "dates", F.array_join(F.array_sort(F.split(F.array_join("w", ""), "")), "").alias("letters"))
    cut = F.expr("transform(array_distinct(split(letters, '')), c -> "
                 "concat(left(letters, instr(letters, c) - 1), substring(letters, instr(letters, c) + 1)))")
    spelt = labels.select(*_RECORD, "dates", F.inline(F.concat(
        F.array(F.struct(F.col("letters"), F.lit(False).alias("short"))),
        F.transform(cut, lambda c: F.struct(c.alias("letters"), F.lit(True).alias("short"))))))
    # With each of its dates, and alone.
    dated = spelt.select(*_RECORD, F.explode(F.concat(F.array(F.lit("")), "dates")).alias("date"), "letters", "short")
    whole = F.lit(False).alias("short")
    return (dated.select(*_RECORD, F.concat(F.lit("label "), "date", F.lit(" "), "letters").alias("key"), "short")
            .unionByName(found.select(*_RECORD, F.explode(F.transform("codes", lambda c: F.concat(F.lit("code "), c))).alias("key"), whole))
            .unionByName(found.join(links, "iri").select(*_RECORD, F.concat(F.lit("link "), "other").alias("key"), whole))
            .unionByName(found.select(*_RECORD, F.concat(F.lit("link "), "iri").alias("key"), whole)))


def _pairs(keys: DataFrame) -> DataFrame:
    """Records of two dumps that share a key which no other record of their dumps has."""
    only = (keys.groupBy("key", "short", "dump_id").agg(F.min("iri").alias("iri"), F.max("iri").alias("last"))
            .where("iri = last").select("key", "short", "dump_id", "iri"))
    a, b = only.alias("a"), only.alias("b")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.dump_id") < F.col("b.dump_id"))
                   & ~(F.col("a.short") & F.col("b.short")))
            .select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in _RECORD]).distinct())


def _score() -> Column:
    def shared(c):
        return F.arrays_overlap(f"{c}_a", f"{c}_b")

    def apart(c):
        return (F.size(f"{c}_a") > 0) & (F.size(f"{c}_b") > 0)

    # Words that only one label has; a lost letter leaves one on each side, or one alone if it was the whole word.
    near = F.exists("words_a", lambda x: F.exists("words_b", lambda y: (
        F.levenshtein(F.array_join(F.array_except(x, y), " "), F.array_join(F.array_except(y, x), " ")) <= 1)))
    label = F.when(shared("words"), _POINTS["words"]).when(near, _POINTS["near"]).otherwise(0)
    facts = sum((F.when(shared(c), _POINTS[c]).when(apart(c), -_AGAINST[c]).otherwise(0) for c in ("codes", "dates")), label)
    return F.when(label + F.when(shared("codes") | shared("dates"), 1).otherwise(0) > 0, facts + F.when(F.col("linked"), _POINTS["links"]).otherwise(0))


def suggest_links(t: DataFrame, labels: Sequence[str], codes: Sequence[str], dates: Sequence[str],
                  same: str = V.OWL_SAMEAS, least: int = 2) -> DataFrame:
    """Pairs of records that seem to describe the same thing and are not linked yet.

    Returns (dump_id_a, iri_a, dump_id_b, iri_b) with the smaller ``dump_id`` first.  A
    record gets at most one partner in each other dump, and none where it has one already.
    Both must prefer each other; ``least`` is the score from which a pair counts.
    """
    found = cut_lineage(records(t, labels, codes, dates))
    everyone = t.where("s_kind = 'iri'").select("dump_id", F.col("s").alias("iri")).distinct()
    links = cut_lineage(known_links(t, same))
    # Dumps in which a record has a partner already.
    taken = cut_lineage(links.join(everyone.select(F.col("iri").alias("other"), F.col("dump_id").alias("taken")), "other")
                        .select("iri", "taken").distinct())
    pairs = _pairs(_keys(found, links))
    for side, other in ("ab", "ba"):
        pairs = pairs.join(taken.select(F.col("iri").alias(f"iri_{side}"), F.col("taken").alias(f"dump_id_{other}")),
                           [f"iri_{side}", f"dump_id_{other}"], "left_anti")
    for side in "ab":
        pairs = pairs.join(found.select(*[F.col(c).alias(f"{c}_{side}") for c in found.columns]), [f"{c}_{side}" for c in _RECORD])
    near = links.groupBy("iri").agg(F.collect_set("other").alias("others"))
    for side in "ab":
        pairs = pairs.join(near.select(F.col("iri").alias(f"iri_{side}"), F.col("others").alias(f"others_{side}")), f"iri_{side}", "left")
    pairs = (pairs.withColumn("linked", F.coalesce(F.arrays_overlap("others_a", "others_b"), F.lit(False)))
             .withColumn("score", _score()).where(F.col("score") >= least))
    ranks = {}
    for side, other in ("ab", "ba"):
        order = Window.partitionBy(f"dump_id_{side}", f"iri_{side}", f"dump_id_{other}").orderBy(F.desc("score"), f"iri_{other}")
        ranks[f"rank_{side}"] = F.row_number().over(order)
    return (pairs.withColumns(ranks).where("rank_a = 1 and rank_b = 1")
            .select("dump_id_a", "iri_a", "dump_id_b", "iri_b"))
