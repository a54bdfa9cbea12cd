"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a filter of all its n-grams and further ones of those that
many of its texts hold.  One table serves all filters: every slot has a bit for
each, and an n-gram sets its filters' bits in two slots.  Looking up both slots
and keeping the common bits gives all languages that know the n-gram at once,
and how common it is in each.  A text goes to the language whose filters hold
most of its n-grams, after taking off what each would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.tables import text_batches

GRAM = 4
# Shares of a language's texts from which on an n-gram enters each of its filters.
LEVELS = (0.0, 0.01, 0.1)
COMMON = 1
# Slots of a table for each n-gram of its fullest filter, and the most bits of a slot's number.
ROOM, MOST_SLOT_BITS = 8, 26
# Bits of a slot, and so the number of filters that one table can hold.
TABLE_FILTERS = 64
# Expected number of labelled texts that are read for a language.
TEXTS_PER_LANGUAGE = 1500

UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """True at the code points of letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str | None, letters: np.ndarray) -> np.ndarray:
    """Hashes of a text's n-grams, one for each letter; what is no letter counts as a space."""
    codes = np.frombuffer(f"  {(text or '').lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters[codes]
    codes = codes * is_letter
    hashes = codes[: 1 - GRAM].copy()
    for i in range(1, GRAM):
        hashes *= np.uint32(0x01000193)
        hashes += codes[i : len(codes) - GRAM + 1 + i]
    return (hashes * np.uint32(0x9E3779B1))[is_letter[1 : len(codes) - GRAM + 2]]


class LanguageFilters:
    """Bit-sliced filters of the n-grams of several languages, given with the share of texts that hold each."""

    def __init__(self, known: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(known)
        filters = [known[language][0][known[language][1] >= level] for language in self.languages for level in LEVELS]
        most = max(map(len, filters), default=0)
        self.slot_bits = np.uint32(min(MOST_SLOT_BITS, max(10, int(ROOM * most).bit_length())))
        self.tables, self.by_chance = [], np.zeros(len(filters))
        for first in range(0, len(filters), TABLE_FILTERS):
            part = filters[first : first + TABLE_FILTERS]
            table = np.zeros(1 << int(self.slot_bits), np.min_scalar_type((1 << len(part)) - 1))
            for bit, hashes in enumerate(part):
                for slots in self._slots(hashes):
                    table[slots] |= table.dtype.type(1 << bit)
                filled = (table >> table.dtype.type(bit) & table.dtype.type(1)).mean()
                self.by_chance[first + bit] = filled**2
            self.tables.append((table, len(part)))

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = np.uint32(32) - self.slot_bits
        return hashes >> rest, (hashes * np.uint32(0x85EBCA6B)) >> rest

    def shares(self, hashes: np.ndarray) -> np.ndarray:
        """The share of the n-grams that each filter holds, corrected for false positives: a row for each language."""
        first, second = self._slots(hashes)
        known = []
        for table, filters in self.tables:
            masks = table[first] & table[second]
            known += [np.count_nonzero(masks & masks.dtype.type(1 << bit)) for bit in range(filters)]
        return np.clip((np.array(known) / max(1, len(hashes)) - self.by_chance) / (1 - self.by_chance), 0, 1).reshape(-1, len(LEVELS))

    def identify(self, text: str | None, letters: np.ndarray) -> tuple[str, float, float]:
        """Language, confidence from 0 to 1, and the share of n-grams that are common in the language."""
        hashes = grams(text, letters)
        if not len(hashes) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        held = self.shares(hashes)
        shares = held.mean(axis=1)
        best = int(shares.argmax())
        total = shares[best] + np.delete(shares, best).max(initial=0)
        return self.languages[best], float(shares[best] / total) if total else 0.0, float(held[best, COMMON])


def learn(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> LanguageFilters:
    """Filters from documents with ``doc_id``, ``text`` and a ``lang`` label.

    Reads about ``texts`` documents of each language, picked by a hash of
    their ids.  Rows without text or label teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters({})
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts / n))]), F.col("lang"))
    read = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, float(min(texts, n)))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    letters = letter_table()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, some in batch.groupby("lang"):
                # Each text counts an n-gram once, so that repetitive texts weigh no more than others.
                found, times = np.unique(np.concatenate([np.unique(grams(t, letters)) for t in some.text]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.astype(np.int64), "texts": times})

    known = (
        text_batches(chosen)
        .select("lang", "text")
        .mapInPandas(counted, "lang string, gram bigint, texts bigint")
        .groupBy("lang", "gram")
        .agg((F.sum("texts") / F.element_at(read, F.col("lang"))).cast("float").alias("share"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("gram", "share")).alias("grams"))
        .select("lang", "grams.gram", "grams.share")
    )
    none = np.empty(0, np.uint32), np.empty(0)
    found = {r.lang: (np.array(r.gram, np.int64).astype(np.uint32), np.array(r.share)) for r in known.collect()}
    return LanguageFilters({lang: found.get(lang, none) for lang in counts})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``known``.

    ``lang_pred`` is a learned language, or ``und`` for a text that is null or
    has no letter; ``score`` (0 to 1) compares the language with the next best
    one, and ``known`` is the share of the text's n-grams that are common in it.
    Repeated rows get equal results, very long texts are read whole, and an
    empty table gives an empty result.
    Columns of these names are replaced; only ``text`` is read.
    """
    letters = letter_table()

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([filters.identify(t, letters) for t in texts], columns=["lang_pred", "score", "known"])

    found = F.pandas_udf(predict, "lang_pred string, score double, known double")
    kept = text_batches(docs).drop("lang_pred", "score", "known")
    return kept.withColumn("__found", found("text")).select(*[F.col(f"`{c}`") for c in kept.columns], "__found.*")
