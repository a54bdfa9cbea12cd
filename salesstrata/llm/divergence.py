"""How far the sources of each language differ in their words.

For each term a language's sources make a row of counts, most of them zero.
Two sources are compared over all terms as if every count were zero, and then
corrected.  Corrections for one non-zero count need only how often each count
occurs in a source.  Those for two come from a frequent-pattern tree: the
non-zero counts of a term, in the order of the sources, are a path; equal
beginnings of paths share their nodes, and each node is compared once with
each of its ancestors, for all terms below it.

Shares are whole billionths, smoothed so that no share is zero, and all
arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstrata.llm.tables import stored, text_batches
from salesstrata.llm.terms import LETTERS, splitter
from salesstrata.operators.gold import broadcast_if_small

LEAST_DOCUMENTS = 3
WHOLE = 1_000_000_000
TERM_RANKS = 200
# Counts that a task gathers before it passes them on.
HELD_COUNTS = 300_000

COUNTED = "lang string, source string, term string, n bigint, documents bigint"
CORRECTED = "a bigint, b bigint, value bigint"


def counted(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term per language and source, summed up within tasks only.

    Every source also has an entry for the empty term, with no occurrences.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = splitter(LETTERS)
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def gathered() -> pa.RecordBatch:
            groups, sizes = [*occurrences], [*map(len, occurrences.values())]
            of = pa.array(np.repeat(np.arange(len(groups)), sizes))
            columns = [
                *(pa.array(names, pa.string()).take(of) for names in zip(*groups, strict=True)),
                pa.array([t for terms in occurrences.values() for t in terms], pa.binary()).cast(pa.string()),
                pa.array([n for terms in occurrences.values() for n in terms.values()], pa.int64()),
                pa.array([documents[g][t] for g in groups for t in occurrences[g]], pa.int64()),
            ]
            occurrences.clear()
            documents.clear()
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in COUNTED.split(", ")])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in (batch["lang"], batch["source"], batch["text"].cast(pa.binary()))), strict=True):
                found = terms_of(text)
                occurrences[lang, source].update(found)
                occurrences[lang, source][b""] = 0
                documents[lang, source].update(set(found))
            if sum(map(len, occurrences.values())) > HELD_COUNTS:
                yield gathered()
        if occurrences:
            yield gathered()

    return text_batches(docs).select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]).mapInArrow(count, COUNTED)


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` occurrences, in billionths; null if there are no terms."""
    whole = F.nullif(total + terms, F.lit(0))
    # Only counts of over nine billion need wider numbers than 64 bits.
    wide = F.call_function("div", (n + 1).cast("decimal(20,0)") * WHOLE, whole.cast("decimal(20,0)"))
    return 1 + F.when(n < 9_000_000_000, F.call_function("div", (n + 1) * WHOLE, whole)).otherwise(wide)


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_terms(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Corrections for terms that two sources both have, from a tree of sorted paths."""

    def off(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for batch in paths:
        sizes = batch.sources.map(len).to_numpy()
        filled = np.arange(sizes.max()) < sizes[:, None]
        source, p, zero = (np.ones(filled.shape, np.int64) for _ in range(3))
        for table, column in ((source, batch.sources), (p, batch.shares), (zero, batch.zeros)):
            table[filled] = np.concatenate(column.to_numpy())
        # A cell is a node of its own unless the path before has the same beginning.
        begun = np.ones(filled.shape, bool)
        equal = (source[1:] == source[:-1]) & (p[1:] == p[:-1]) & filled[1:] & filled[:-1]
        begun[1:] = ~np.logical_and.accumulate(equal, axis=1)
        below = np.zeros(filled.shape, np.int64)
        for depth in range(filled.shape[1]):
            starts = np.flatnonzero(begun[:, depth])
            below[starts, depth] = np.add.reduceat(batch.terms.to_numpy(np.int64), starts)
        row, depth = np.nonzero(begun & filled)
        found = []
        for up in range(1, filled.shape[1]):
            row, depth = row[depth >= up], depth[depth >= up]
            node, above = (row, depth), (row, depth - up)
            for x, y in ((node, above), (above, node)):
                value = off(p[x], p[y]) - off(p[x], zero[y]) - off(zero[x], p[y]) + off(zero[x], zero[y])
                found.append(pd.DataFrame({"a": source[x], "b": source[y], "value": value * below[node]}))
        if found:
            yield pd.concat(found).groupby(["a", "b"], as_index=False).sum()


def audit(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has each
    other source of the language with the distance from it, part ``term`` the
    ``TERM_RANKS`` terms that the source uses more than its language does.
    Terms count if at least ``LEAST_DOCUMENTS`` of the language's documents
    have them.  ``docs`` has ``lang``, ``source`` and ``text``, whose nulls count as empty;
    other columns are not read and repeated rows count each time.  Sources
    without any counted term take part; a language without any has distances
    of 0; an empty table gives an empty result.  The table of sources is joined
    with itself by language, as the result holds every pair.
    """
    # Both groupings keep the terms where the first shuffle has brought them.
    by_source = counted(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )
    by_term = by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")
    )
    by_term = stored(by_term.where((F.col("term") == "") | (F.col("documents") >= LEAST_DOCUMENTS)).drop("documents").withColumn(
        "term_id", F.monotonically_increasing_id()), "term-counts")
    entries = by_term.select("lang", "term", "term_id", "lang_n", F.inline("counts"))
    langs = by_term.where("term != ''").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = entries.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang", "left").na.fill(0, ["terms", "lang_total"])
    sources = stored(
        sources.withColumn("zero", share(F.lit(0), F.col("total"), F.col("terms"))).withColumn("id", F.monotonically_increasing_id()), "sources"
    )
    few = broadcast_if_small(sources)
    shares = stored(
        entries.where("term != ''").join(few, ["lang", "source"]).select(
            "lang", "source", "id", "term", "term_id", "zero", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
        ),
        "shares",
    )

    def ranked(part: DataFrame, name: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
        return part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    apart = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    own_terms = ranked(apart, "term").where(F.col("rank") <= TERM_RANKS)

    # As if no term occurred anywhere.
    a, b = sources.select("lang", "source", "terms", F.col("id").alias("a"), F.col("zero").alias("za")), few.select(
        "lang", F.col("source").alias("item"), F.col("id").alias("b"), F.col("zero").alias("zb")
    )
    pairs = a.join(b, "lang").where("a != b")
    nothing = distance(F.col("za"), F.col("zb"))
    # Terms of either source, as if the other had none of them.
    alike = shares.groupBy("lang", "id", "zero", "p").agg(F.count("*").alias("n"))
    single = alike.join(b, "lang").where("id != b").select(
        "id", "b",
        (F.col("n") * (distance(F.col("p"), F.col("zb")) - distance(F.col("zero"), F.col("zb")))).alias("to"),
        (F.col("n") * (distance(F.col("zb"), F.col("p")) - distance(F.col("zb"), F.col("zero")))).alias("from"),
    )
    single = single.select(F.explode(F.array(
        F.struct(F.col("id").alias("a"), "b", F.col("to").alias("value")), F.struct(F.col("b").alias("a"), F.col("id").alias("b"), F.col("from").alias("value"))
    )).alias("x")).select("x.*")
    # Terms of both.
    path = F.sort_array(F.collect_list(F.struct("id", "p", "zero"))).alias("path")
    paths = stored(shares.groupBy("term_id").agg(path).groupBy("path").agg(F.count("*").alias("terms")), "paths")
    both = paths.repartitionByRange("path").sortWithinPartitions("path").select(
        F.col("path.id").alias("sources"), F.col("path.p").alias("shares"), F.col("path.zero").alias("zeros"), "terms"
    ).mapInPandas(_shared_terms, CORRECTED)

    corrections = single.union(both).groupBy("a", "b").agg(F.sum("value").alias("value"))
    value = F.coalesce(F.col("terms") * nothing, F.lit(0)) + F.coalesce("value", F.lit(0))
    others = pairs.join(corrections, ["a", "b"], "left").select("lang", "source", "item", value.alias("value"))
    return ranked(others, "pair").union(own_terms)
