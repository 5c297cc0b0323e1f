"""Search a graph for a pattern of several statements that share variables.

One reading of the triples selects and stores the matches of every pattern, with constants
pushed into the scan.  The patterns are then joined on their shared variables, beginning with
the one that matches the fewest triples.  The next one is always the pattern whose join has
the fewest rows, counted exactly from how often each term occurs on both sides.  A small
pattern can be a poor choice: joining the instances of a class with each other gives all
their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, stored
from .structure import normalized

Pattern = tuple[str, str, str]


def _position(place: str) -> Column:
    """The term in one position of a triple: kind, text, datatype and language."""
    absent = F.lit(None).cast("string")
    if place == "o":
        return F.struct(F.col("o_kind").alias("kind"), F.col("o").alias("text"), F.col("o_datatype").alias("datatype"), F.col("o_lang").alias("lang"))
    kind = F.col("s_kind") if place == "s" else F.lit("iri")
    return F.struct(kind.alias("kind"), F.col(place).alias("text"), absent.alias("datatype"), absent.alias("lang"))


def _shape(pattern: Pattern) -> Pattern:
    """The pattern with numbered variables: patterns that differ only in names have the same matches."""
    numbers: dict[str, str] = {}
    s, p, o = (numbers.setdefault(term, f"?{len(numbers)}") if term.startswith("?") else term for term in pattern)
    return s, p, o


def _fit(pattern: Pattern) -> tuple[Column, dict[str, Column]]:
    """Whether a triple fits the pattern, and the terms that its variables then have."""
    fits, variables = F.lit(True), {}
    for place, term in zip("spo", pattern):
        if not term.startswith("?"):
            # A constant is an IRI, or a blank node by its label.
            fits &= F.col(place) == term
            if place != "p":
                fits &= F.col(f"{place}_kind") == ("bnode" if term.startswith("_:") else "iri")
        elif term in variables:
            fits &= variables[term].eqNullSafe(_position(place))
        else:
            variables[term] = _position(place)
    return fits, variables


def match_patterns(t: DataFrame, patterns: Sequence[Pattern]) -> dict[Pattern, DataFrame]:
    """Distinct terms of each pattern's variables, one column each, in every dump.

    The triples are read once for all patterns.  The matches are stored, as a search counts
    them several times before it joins them.
    """
    shapes = list(dict.fromkeys(map(_shape, patterns)))
    fits = [_fit(shape) for shape in shapes]
    absent = F.lit(None).cast("struct<kind: string, text: string, datatype: string, lang: string>")
    matches = [F.when(fit, F.struct(F.lit(i).alias("shape"), *[terms.get(v, absent).alias(v) for v in ("?0", "?1", "?2")]))
               for i, (fit, terms) in enumerate(fits)]
    found = (normalized(t).where(reduce(Column.__or__, [fit for fit, _ in fits]))
             .select("dump_id", F.inline(F.array_compact(F.array(*matches)))).distinct())
    path = scratch_path(t.sparkSession, "matches")
    found.write.partitionBy("shape").parquet(path)
    found = t.sparkSession.read.schema(found.schema).parquet(path)
    return {pattern: found.where(F.col("shape") == shapes.index(_shape(pattern))).select("dump_id", *[
        F.col(f"`{number}`").alias(name) for number, name in dict(zip(_shape(pattern), pattern)).items() if name.startswith("?")])
        for pattern in patterns}


def _common(a: DataFrame, b: DataFrame) -> list[str]:
    return [c for c in b.columns if c in a.columns]


def smallest_join(result: DataFrame, patterns: Sequence[DataFrame]) -> int:
    """Which of ``patterns`` gives the fewest rows when joined with ``result`` on all common columns."""
    sizes = []
    for i, m in enumerate(patterns):
        common = _common(result, m)
        # Equal terms meet in one group, nulls inside them included.
        sides = [side.groupBy(*[F.col(f"`{c}`") for c in common]).agg(F.count("*").cast("double").alias("n"), F.lit(k).alias("k"))
                 for k, side in enumerate((result, m))]
        both = (sides[0].unionByName(sides[1]).groupBy(*[F.col(f"`{c}`") for c in common])
                .agg(F.sum(F.when(F.col("k") == 0, F.col("n"))).alias("a"), F.sum(F.when(F.col("k") == 1, F.col("n"))).alias("b")))
        sizes.append(both.agg(F.lit(i).alias("i"), F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0.0)).alias("n")))
    return min(reduce(DataFrame.unionAll, sizes).collect(), key=lambda r: (r["n"], r["i"]))["i"]


def search_graph(t: DataFrame, patterns: Sequence[Pattern], matches: dict[Pattern, DataFrame] | None = None) -> DataFrame:
    """Solutions of ``patterns`` in each dump: dump_id and a column of terms per variable.

    A pattern is (subject, predicate, object).  A name such as ``?x`` is a variable; anything
    else is an IRI or a blank node label.  A solution gives every variable one term so that
    all patterns are statements of the dump.  Equal terms have the same kind, text, datatype
    and language.  Columns are named as the variables, without the question mark.
    Several searches of the same triples can share ``matches``, made by ``match_patterns``.
    """
    if not patterns:
        raise ValueError("a search needs at least one pattern")
    matches = matches or match_patterns(t, patterns)
    found = [matches[p] for p in patterns]
    # One row of counts per search decides the order; the result doesn't depend on it.
    sizes = [r["n"] for r in reduce(DataFrame.unionAll, [
        m.agg(F.lit(i).alias("i"), F.count("*").alias("n")) for i, m in enumerate(found)]).orderBy("i").collect()]
    left = sorted(range(len(found)), key=lambda i: sizes[i])
    result = found[left.pop(0)]
    while left:
        # Patterns without a common variable are combined within each dump, as the search asks for.
        choice = [i for i in left if len(_common(result, found[i])) > 1] or left
        following = choice[smallest_join(result, [found[i] for i in choice])] if len(choice) > 1 else choice[0]
        left.remove(following)
        common = _common(result, found[following])
        right = found[following].select([F.col(f"`{c}`").alias(f"right {c}") for c in found[following].columns])
        same = [F.col(f"`{c}`").eqNullSafe(F.col(f"`right {c}`")) for c in common]
        result = result.join(right, same).select(
            *[F.col(f"`{c}`") for c in result.columns],
            *[F.col(f"`right {c}`").alias(c) for c in found[following].columns if c not in common])
        if len(left) > 1:
            # The next choice counts these rows before the join reads them.
            result = stored(result, "solutions")
    return result.select("dump_id", *[F.col(f"`{c}`").alias(c[1:]) for c in result.columns if c != "dump_id"])
