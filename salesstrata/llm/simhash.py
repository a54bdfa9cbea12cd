"""Near-duplicate documents by 64-bit fingerprints within a few bits of each other.

Distinct fingerprints are dealt out by a vantage-point tree: each inner node
holds a fingerprint and a radius, and sends what lies within the radius one
way and the rest the other way.  Two fingerprints ``d`` bits apart differ by
at most ``d`` in their distance to any vantage point, so only the inner ones
within ``d`` of the boundary are copied to the outer side.  The same split
goes on inside every shard down to small leaves, where all pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.links import components
from salesstrata.llm.tables import stored, text_batches

SEED = 42
SHARD_ROWS = 1 << 14
SAMPLE_ROWS = 1 << 16
LEAF_ROWS = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text; null and wordless texts have 0.

    A bit is set if more than half of the hashed word shingles have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([*map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))], np.uint64)
    count = len(hashes)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65536):
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def _distances(marks: np.ndarray, vantage: np.int64) -> np.ndarray:
    return np.bitwise_count((marks ^ vantage).view(np.uint64))


def _split(marks: np.ndarray) -> tuple[np.int64, int] | None:
    """A vantage point and a radius that part the marks most evenly, if any does."""
    best, found = 0, None
    for vantage in marks[np.linspace(0, len(marks) - 1, 5).astype(int)]:
        away = _distances(marks, vantage)
        for radius in {int(np.median(away)), int(np.median(away)) - 1}:
            smaller = min(inside := int((away <= radius).sum()), len(marks) - inside)
            if smaller > best:
                best, found = smaller, (vantage, radius)
    return found


class VantageTree:
    """The upper part of the tree, fitted to a sample; its leaves are the shards."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.nodes: list[tuple[np.int64, int, int, int] | None] = []
        self._grow(sample, levels)

    def _grow(self, marks: np.ndarray, levels: int) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        if levels and len(marks) > 1 and (cut := _split(marks)):
            inside = _distances(marks, cut[0]) <= cut[1]
            self.nodes[at] = (*cut, self._grow(marks[inside], levels - 1), self._grow(marks[~inside], levels - 1))
        return at

    def shards(self, marks: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every shard with the marks that belong to it or lie near enough to its boundary."""
        todo = [(0, marks)]
        while todo:
            at, some = todo.pop()
            if not len(some):
                continue
            if (node := self.nodes[at]) is None:
                yield at, some
                continue
            vantage, radius, inner, outer = node
            away = _distances(some, vantage)
            todo += [(inner, some[away <= radius]), (outer, some[away > radius - bits])]


def _joined(marks: np.ndarray, bits: int) -> np.ndarray:
    """For each mark of a leaf the position of the first one that it is linked with, directly or not."""
    roots = np.arange(len(marks))
    while True:
        low = roots.copy()
        for start in range(0, len(marks), LEAF_ROWS):
            rows = slice(start, start + LEAF_ROWS)
            near = np.bitwise_count((marks[rows, None] ^ marks[None]).view(np.uint64)) <= bits
            low[rows] = np.where(near, roots[None], len(marks)).min(axis=1)
        low = low[low]
        if (low == roots).all():
            return roots
        roots = low


def linked(marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all marks within ``bits`` of each other, at most one for each mark of a leaf."""
    a, b, todo = [], [], [marks]
    while todo:
        some = todo.pop()
        cut = _split(some) if len(some) > LEAF_ROWS else None
        if cut:
            away = _distances(some, cut[0])
            sides = [some[away <= cut[1]], some[away > cut[1] - bits]]
            if max(map(len, sides)) < 0.95 * len(some):
                todo += sides
                continue
        roots = _joined(some, bits)
        moved = roots != np.arange(len(some))
        a.append(some[moved])
        b.append(some[roots[moved]])
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id, mark, component_id``: documents whose fingerprints are linked by steps of at most ``bits`` bits.

    ``component_id`` is the smallest ``doc_id`` of the group.  Only ``doc_id``
    and ``text`` are read.  Null and wordless texts form one group with mark
    0, a row without ``doc_id`` takes part by its text (a group of such rows
    alone has a null ``component_id``), repeated rows stay, and an empty table
    gives an empty result.
    """

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t, shingle) for t in batch.text), np.int64, len(batch))
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "mark": marks})

    marks = stored(
        text_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInPandas(marked, "doc_id bigint, mark bigint"), "marks"
    )
    firsts = stored(marks.groupBy("mark").agg(F.min("doc_id").alias("first")), "first-marks")
    rows = firsts.count()
    levels = max(0, int(np.ceil(np.log2(max(1, rows) / SHARD_ROWS))))
    share = min(1.0, SAMPLE_ROWS / max(1, rows))
    sample = firsts.where(F.pmod(F.xxhash64("mark"), F.lit(1 << 30)) < int(share * (1 << 30))).select("mark") if levels else firsts.limit(0).select("mark")
    tree = VantageTree(np.array([r.mark for r in sample.collect()], np.int64), levels)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, some in tree.shards(batch.mark.to_numpy(), bits):
                yield pd.DataFrame({"shard": shard, "mark": some})

    def compared(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = linked(shard.mark.to_numpy(), bits)
        return pd.DataFrame({"a": a, "b": b})

    links = (
        firsts.select("mark")
        .mapInPandas(dealt, "shard int, mark bigint")
        .repartition(1 << levels, "shard")
        .groupBy("shard")
        .applyInPandas(compared, "a bigint, b bigint")
    )
    roots = components(links)
    grouped = firsts.join(roots, firsts.mark == roots.node, "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root")
    )
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = grouped.join(lowest, "root").select("mark", "component_id")
    return marks.join(groups, "mark").select("doc_id", "mark", "component_id")
