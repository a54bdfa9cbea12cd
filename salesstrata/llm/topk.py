"""Exact nearest vectors by integer inner product.

Components act as the terms of a search.  In every shard of the vectors each
term has a posting column and a bound on what it can add to a score.  Terms
whose bounds together cannot reach the current tenth-best score are not
essential: a vector is first scored on the essential terms alone, and its
other terms are looked up only while it can still enter the result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 4096
# Vectors scored together before the score to beat is raised.
BLOCK_ROWS = 2048

RESULT = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``terms``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull()).where(~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("terms"),
    )


def best_in_shard(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of a shard for one query, and their scores.

    ``ids`` ascend, and ``postings`` has a row for each term and a column for
    each vector.  Equal scores go to the smaller id.
    """
    kept_rows, kept_scores, to_beat = np.empty(0, int), np.empty(0, np.int64), None
    for start in range(0, len(ids), BLOCK_ROWS):
        block = postings[:, start : start + BLOCK_ROWS]
        bounds = np.maximum(query * block.max(axis=1), query * block.min(axis=1))
        order = np.argsort(-np.abs(bounds), kind="stable")
        # rest[i]: the most that the terms from the i-th on can add.
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        essential = len(order) if to_beat is None else int(np.argmax(rest <= to_beat)) if (rest <= to_beat).any() else len(order)
        terms = order[:essential]
        scores = query[terms] @ block[terms]
        rows = np.arange(block.shape[1])
        for i in range(essential, len(order)):
            open_rows = scores + rest[i] > to_beat
            if not open_rows.all():
                rows, scores = rows[open_rows], scores[open_rows]
            if not len(rows):
                break
            scores = scores + query[order[i]] * block[order[i], rows]
        rows = rows + start
        other = ids[rows] != own
        kept_rows = np.append(kept_rows, rows[other])
        kept_scores = np.append(kept_scores, scores[other])
        first = np.argsort(-kept_scores, kind="stable")[:k]
        kept_rows, kept_scores = kept_rows[first], kept_scores[first]
        to_beat = kept_scores[-1] if len(kept_scores) == k else None
    return kept_rows, kept_scores


def _matrix(terms: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(terms), width), np.int64)
    for row, values in zip(out, terms, strict=True):
        row[: len(values)] = values
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and an array ``terms`` of whole numbers; shorter
    arrays count as padded with zeros.  ``is_query`` picks the query rows.
    Returns ``query_id, rank, vec_id, score``; equal scores rank by ``vec_id``,
    rows that repeat a ``vec_id`` each take a rank, and a query without any
    other row has no result.  Queries meet the vectors in blocks of fixed
    size, each of which yields at most ``k`` rows for a query.
    """
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = math.ceil(rows / SHARD_ROWS) or 1, math.ceil(queries / QUERY_ROWS) or 1

    def dealt(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(count)).alias(name)

    def each(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(name)

    against = vectors.select("vec_id", "terms", dealt("shard", shards), each("block", blocks))
    asked = vectors.where(is_query).select("vec_id", "terms", dealt("block", blocks), each("shard", shards))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            left = left.sort_values("vec_id")
            width = max(map(len, [*left.terms, *right.terms]))
            ids, postings = left.vec_id.to_numpy(), np.ascontiguousarray(_matrix(left.terms, width).T)
            for own, query in zip(right.vec_id, _matrix(right.terms, width), strict=True):
                at, scores = best_in_shard(query, own, ids, postings, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[at], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    hits = against.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, RESULT)
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
