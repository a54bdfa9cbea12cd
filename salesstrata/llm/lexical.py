"""Ranked lexical search in which the queries travel and the postings stay.

The terms of all queries are dealt to a few owners, the rarest terms first.
Queries travel in bundles, which hold for each query the scores that documents
have so far.  At every owner a bundle meets the postings of the owner's terms,
adds what they contribute and drops documents that the terms still to come
cannot lift among the best.  All contributions are whole numbers, so the
order of the owners changes no score.

Documents are dealt to shards of bounded size, and a bundle visits each shard
by itself: no step holds the scores of all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstrata.llm.tables import stored, text_batches
from salesstrata.llm.terms import LETTERS_AND_DIGITS, splitter
from salesstrata.operators.gold import broadcast_if_small

SHARD_DOCUMENTS = 4096
BUNDLE_ITEMS = 256
# Shares of the documents up to which a term belongs to the first, second, ... owner.
OWNED_SHARES = (0.001, 0.03, 1.0)
# Terms of a vocabulary that is sent to every task.
BROADCAST_TERMS = 200_000

# A posting's contribution is its term's weight times less than this.
MOST_GAIN = 1_000_000

COUNTED = "row bigint, id bigint, length bigint, term string, tf bigint"
BUNDLE = "bundle bigint, shard bigint, item_id bigint, terms array<bigint>, rest array<bigint>, documents binary, scores binary"
FOUND = "item_id bigint, row bigint, score bigint"


def counted(texts: DataFrame, id_column: str) -> DataFrame:
    """How often each term occurs in each row of ``texts``.

    Every row with a term also has an entry for the empty term, which stands
    for the row as a whole.  ``row`` numbers the rows; read it from a stored table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of, row = splitter(LETTERS_AND_DIGITS), TaskContext.get().partitionId() << 33
        for batch in batches:
            terms, tf, sizes, lengths = [], [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = terms_of(text or b"")
                counts = Counter(found)
                if found:
                    counts[b""] = len(found)
                terms += counts.keys()
                tf += counts.values()
                sizes.append(len(counts))
                lengths.append(len(found))
            rows = np.arange(row, row + len(sizes))
            row += len(sizes)
            at = np.repeat(np.arange(len(sizes)), sizes)
            columns = [
                pa.array(rows[at]), batch["id"].take(pa.array(at)), pa.array(np.array(lengths, np.int64)[at]),
                pa.array(terms, pa.binary()).cast(pa.string()), pa.array(tf, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in COUNTED.split(", ")])

    return text_batches(texts).select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(count, COUNTED)


def _serve(k: int, owner: int, last: bool):
    """What the terms of one owner add to the queries of one bundle, over one shard."""

    def serve(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        postings = postings.sort_values("term_id")
        term_ids, starts = np.unique(postings.term_id.to_numpy(np.int64), return_index=True)
        ends = np.append(starts[1:], len(postings))
        before = [np.frombuffer(d, np.int64) for d in bundle.documents]
        rows = np.unique(np.concatenate([postings.row.to_numpy(np.int64), *before]))
        places, gains = np.searchsorted(rows, postings.row), postings.gain.to_numpy(np.int64)
        documents, scores = [], []
        for terms, rest, seen, had in zip(bundle.terms, bundle.rest, before, bundle.scores, strict=True):
            total = np.zeros(len(rows), np.int64)
            total[np.searchsorted(rows, seen)] = np.frombuffer(had, np.int64)
            for i in np.flatnonzero(np.isin(term_ids, terms)):
                total[places[starts[i] : ends[i]]] += gains[starts[i] : ends[i]]
            live = np.flatnonzero(total)
            if len(live) > k:
                to_beat = np.partition(total[live], -k)[-k]
                live = live[total[live] + rest[owner] >= to_beat]
            documents.append(rows[live])
            scores.append(total[live])
        if last:
            items = bundle.item_id.astype("Int64").repeat([len(d) for d in documents])
            none = np.empty(0, np.int64)
            return pd.DataFrame({"item_id": items.array, "row": np.concatenate([none, *documents]), "score": np.concatenate([none, *scores])})
        return bundle.assign(
            item_id=bundle.item_id.astype("Int64"), documents=[d.tobytes() for d in documents], scores=[s.tobytes() for s in scores]
        )

    return serve


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read.  Rows that share an ``item_id`` form
    one item with the terms of all of them; rows that share a ``doc_id`` are
    documents of their own.  Null and empty texts have no terms: such a
    document is never found and such an item finds nothing, as does any item
    in an empty table.  Equal scores rank by ``doc_id``, and only documents
    with a score above 0 count.
    """
    asked = stored(counted(items, "item_id").where("term != ''").select(F.col("id").alias("item_id"), "term").distinct(), "asked")
    words = stored(asked.select("term").union(docs.sparkSession.createDataFrame([("",)], "term string")).distinct(), "words")
    postings = stored(counted(docs, "doc_id").join(broadcast_if_small(words, BROADCAST_TERMS), "term"), "postings")

    whole = postings.where("term = ''")
    documents, length = whole.agg(F.count("*"), F.sum("tf")).first()
    n_items = asked.select("item_id").distinct().count()
    shards, bundles = math.ceil(documents / SHARD_DOCUMENTS) or 1, math.ceil(n_items / BUNDLE_ITEMS) or 1

    def dealt(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count))

    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * documents).cast("int") for share in OWNED_SHARES[:-1])
    frequency = postings.where("term != ''").groupBy("term").agg(F.count("*").alias("df"))
    terms = stored(
        frequency.select("term", weight.alias("weight"), owner.alias("owner"), F.monotonically_increasing_id().alias("term_id")), "terms"
    )
    known = asked.join(terms, "term").withColumn("bundle", dealt("item_id", bundles))

    # rest[o]: the most that the owners after o can add to a document's score.
    rest = [F.sum(F.when(F.col("owner") > o, F.col("weight") * MOST_GAIN).otherwise(0)) for o in range(len(OWNED_SHARES))]
    travelling = known.groupBy("bundle", "item_id").agg(F.collect_list("term_id").alias("terms"), F.array(*rest).alias("rest")).select(
        "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        "item_id", "terms", "rest", F.lit(b"").alias("documents"), F.lit(b"").alias("scores"),
    )

    asking = stored(known.groupBy("term", "term_id", "weight", "owner").agg(F.collect_set("bundle").alias("bundles")), "asking")
    norm = 10 + F.call_function("div", 90 * F.col("length") * documents, F.lit(length or 1))
    gain = F.col("weight") * F.call_function("div", 1_000_000_000 * F.col("tf"), 1000 * F.col("tf") + 8 * norm)
    for o in range(len(OWNED_SHARES)):
        owned = broadcast_if_small(asking.where(F.col("owner") == o), BROADCAST_TERMS)
        here = postings.join(owned, "term").select(
            F.explode("bundles").alias("bundle"), dealt("row", shards).alias("shard"), "row", "term_id", gain.alias("gain")
        )
        last = o == len(OWNED_SHARES) - 1
        travelling = (
            travelling.groupBy("bundle", "shard")
            .cogroup(here.groupBy("bundle", "shard"))
            .applyInPandas(_serve(k, o, last), FOUND if last else BUNDLE)
        )
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id", "row")
    found = travelling.join(whole.select("row", F.col("id").alias("doc_id")), "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
