"""Finding credentials in texts by patterns and a character convolutional network.

Patterns find assignments to well-known names, access key ids and long
hexadecimal keys.  Every other run of at least eight key characters is a
candidate too: a small network reads its characters and those around it, after
learning from what the patterns find and what they leave.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase
from string import digits as DIGITS
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.tables import stored, text_batches

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "model")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
DIGIT = re.compile("[0-9]")
BEFORE, AFTER = 24, 8

# Examples of each group: secrets, and other candidates without and with a
# digit, as the few with one would hardly be among the many words.
EXAMPLES = 1500
WORD, NUMBER, SECRET = GROUPS = range(3)
# Characters that made-up keys are drawn from, with digits twice so that hardly any key has
# none, and the number of keys that a known secret is replaced with in turn.
ALPHABETS = tuple(2 * DIGITS + letters for letters in (ascii_letters, ascii_letters, ascii_letters + "-_", ascii_uppercase, ascii_lowercase))
VARIANTS = 10
# Candidates that the network reads at once.
READ_AT_ONCE = 2000

# The network: symbols are ASCII codes, counted from 128 on inside the candidate.
SYMBOLS, WIDTH, FILTERS, STEPS, RATE = 256, 5, 16, 120, 0.05
# Share of known secrets that a threshold has to let through.
RECALL = 0.95

FINDINGS = "array<struct<kind:string,start:bigint,end:bigint>>"


def by_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, position in ``KINDS``, end) of all findings of the patterns, in order."""
    found = []
    small = text.lower()
    if any(n in small for n in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def symbols(text: str, start: int, end: int, alone: bool = False) -> np.ndarray:
    """A candidate and its surroundings as symbols, with room for one filter at either end.

    With ``alone`` the surroundings are blank.
    """
    first = max(0, start - BEFORE)
    around = text[first : end + AFTER].encode("ascii", "replace")
    codes = np.frombuffer(around, np.uint8).astype(np.int64)
    codes[start - first : end - first] += SYMBOLS // 2
    if alone:
        codes[codes < SYMBOLS // 2] = 0
    return np.pad(codes, WIDTH - 1)


def all_symbols(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ``symbols`` of many candidates of one text in a row, and the length of each."""
    codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    start, end = np.array(spans, np.int64).T
    first, last = np.maximum(start - BEFORE, 0), np.minimum(end + AFTER, len(codes))
    sizes = last - first + 2 * (WIDTH - 1)
    at = np.arange(sizes.sum()) + np.repeat(first - (WIDTH - 1) - np.cumsum(sizes) + sizes, sizes)
    start, end, first, last = (np.repeat(x, sizes) for x in (start, end, first, last))
    around = np.where((at >= first) & (at < last), codes[np.clip(at, 0, len(codes) - 1)], 0)
    return around + SYMBOLS // 2 * ((at >= start) & (at < end)), sizes


class CharacterNetwork:
    """One convolution over characters, its strongest response anywhere, and a logistic output."""

    def __init__(self) -> None:
        random = np.random.default_rng(0)
        self.filters = random.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS))
        self.weights, self.bias = random.normal(0, 0.3, FILTERS), 0.0
        self.scale, self.shift, self.threshold = 1.0, 0.0, 1.0

    def _responses(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(r) - WIDTH + 1 for r in rows])
        starts = np.cumsum(sizes) - sizes
        windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(r, WIDTH) for r in rows])
        values = sum(self.filters[k][windows[:, k]] for k in range(WIDTH))
        return windows, values, np.maximum(np.maximum.reduceat(values, starts), 0), sizes

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        return self._responses(rows)[2] @ self.weights + self.bias

    def is_secret(self, rows: list[np.ndarray]) -> np.ndarray:
        return self.probability(self.logits(rows)) >= self.threshold

    def secrets_among(self, text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Those of a text's candidates that are secrets."""
        found = []
        for i in range(0, len(spans), READ_AT_ONCE):
            some = spans[i : i + READ_AT_ONCE]
            codes, sizes = all_symbols(text, some)
            values = sum(np.take(self.filters[k], codes[k : len(codes) - WIDTH + 1 + k], axis=0) for k in range(WIDTH))
            # Every second stretch holds the windows that reach into the next candidate's symbols.
            ends = np.cumsum(sizes)
            stretches = np.stack([ends - sizes, ends - WIDTH + 1], axis=1).ravel()[:-1]
            top = np.maximum(np.maximum.reduceat(values, stretches)[::2], 0)
            secret = self.probability(top @ self.weights + self.bias) >= self.threshold
            found += [span for span, is_one in zip(some, secret, strict=True) if is_one]
        return found

    def probability(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        """Train on three quarters of the examples; calibrate and set the threshold on the rest."""
        aside = np.arange(len(rows)) % 4 == 3
        if len({*labels[aside]}) < 2 or len({*labels[~aside]}) < 2:
            return
        self._descend([r for r, a in zip(rows, aside, strict=True) if not a], labels[~aside])
        # Reading candidates takes a third less time with short numbers.
        self.filters = self.filters.astype(np.float32)
        logits, known = self.logits([r for r, a in zip(rows, aside, strict=True) if a]), labels[aside]
        for _ in range(200):
            off = self.probability(logits) - known
            self.scale -= 0.1 * ((off * logits).mean() + 0.01 * (self.scale - 1))
            self.shift -= 0.1 * off.mean()
        self.threshold = float(np.quantile(self.probability(logits[known == 1]), 1 - RECALL, method="lower"))

    def _descend(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        squares = [np.full_like(self.filters, 1e-8), np.full_like(self.weights, 1e-8), 1e-8]
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
        for _ in range(STEPS):
            windows, values, top, sizes = self._responses(rows)
            off = weight * (1 / (1 + np.exp(-np.clip(top @ self.weights + self.bias, -30, 30))) - labels)
            # Only the position with the strongest response passes a slope on.
            at, which = np.nonzero((values == np.repeat(top, sizes, axis=0)) & (values > 0))
            slopes = (np.repeat(off, sizes)[at]) * self.weights[which]
            d_filters = np.zeros_like(self.filters)
            for k in range(WIDTH):
                np.add.at(d_filters[k], (windows[at, k], which), slopes)
            for i, (name, slope) in enumerate((("filters", d_filters), ("weights", off @ top), ("bias", off.sum()))):
                squares[i] = 0.95 * squares[i] + 0.05 * slope**2
                setattr(self, name, getattr(self, name) - RATE * slope / np.sqrt(squares[i] + 1e-10))


def value_span(text: str, start: int, kind: int, end: int) -> tuple[int, int]:
    """The credential itself within a finding of the patterns, without the name that it is assigned to."""
    return (ASSIGNED.match(text, start).start(2), end) if kind == 0 else (start, end)


def _apart(spans: list[tuple[int, int]], found: list[tuple[int, int, int]]) -> list[bool]:
    """For each span whether it overlaps none of the findings, which are in order."""
    if not found or not spans:
        return [True] * len(spans)
    starts, ends = np.array([f[0] for f in found]), np.maximum.accumulate([f[2] for f in found])
    first, last = np.array(spans).T
    before = np.searchsorted(starts, last)
    return ((before == 0) | (ends[before - 1] <= first)).tolist()


def variants(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """The text with a secret as it is, and with made-up keys of other alphabets and lengths in its place.

    The patterns know few kinds of keys; any random mix of characters should look like one.
    """
    yield text, start, end
    random = np.random.default_rng(crc32(text[start:end].encode()))
    before, after = text[max(0, start - BEFORE) : start], text[end : end + AFTER]
    for i in range(VARIANTS):
        key = "".join(random.choice([*ALPHABETS[i % len(ALPHABETS)]], random.integers(10, 41)))
        yield before + key + after, len(before), len(before) + len(key)


def in_capitals(codes: np.ndarray) -> np.ndarray:
    """Symbols of a text as if it were written in capitals."""
    return codes - 32 * np.isin(codes % (SYMBOLS // 2), np.frombuffer(ascii_lowercase.encode(), np.uint8))


def train(examples: list[tuple[int, bytes]]) -> CharacterNetwork:
    """A network trained on examples given as (group, symbols), in any fixed order."""
    rows = [(int(group == SECRET), np.frombuffer(x, np.uint8).astype(np.int64)) for group, x in examples]
    # Few words come in capitals, yet all may.
    rows = [r for row, (group, _) in zip(rows, examples, strict=True) for r in ([row, (0, in_capitals(row[1]))] if group == WORD else [row])]
    network = CharacterNetwork()
    network.fit([codes for _, codes in rows], np.array([label for label, _ in rows]))
    return network


class Examples:
    """Of all examples added to a group, the ``EXAMPLES`` different ones with the smallest hashes."""

    def __init__(self) -> None:
        self.kept: dict[int, set[tuple[int, bytes]]] = {}
        self.limits: dict[int, int] = {}

    def add(self, group: int, text: str, start: int, end: int) -> None:
        mark = crc32(text[max(0, start - BEFORE) : end + AFTER].encode("ascii", "replace"))
        if mark <= self.limits.get(group, mark):
            kept = self.kept.setdefault(group, set())
            # Half of the examples are seen without their surroundings, so that the network learns what keys look like.
            kept.add((mark, symbols(text, start, end, mark % 2 == 1).astype(np.uint8).tobytes()))
            if len(kept) >= 2 * EXAMPLES:
                self.kept[group] = {*sorted(kept)[:EXAMPLES]}
                self.limits[group] = max(self.kept[group])[0]

    def rows(self) -> list[tuple[int, int, bytes]]:
        return [(group, *example) for group, kept in self.kept.items() for example in sorted(kept)[:EXAMPLES]]


def learn(docs: DataFrame) -> CharacterNetwork | None:
    """A network trained on candidates in the documents, labelled by the patterns.

    All documents are searched, so that rare secrets are found; at most
    ``EXAMPLES`` candidates of each group are used, picked by a hash.  Gives
    None if the documents hold no secrets or nothing else to tell them from.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some = Examples()
        for batch in batches:
            for text in batch.text:
                found = by_patterns(text)
                other = candidates(text)
                for finding in found:
                    for example in variants(text, *value_span(text, *finding)):
                        some.add(SECRET, *example)
                for (start, end), apart in zip(other, _apart(other, found), strict=True):
                    if apart:
                        some.add(NUMBER if DIGIT.search(text, start, end) else WORD, text, start, end)
        yield pd.DataFrame(some.rows(), columns=["group", "mark", "x"])

    texts = text_batches(docs).select("text").where("text is not null")
    found = stored(texts.mapInPandas(examples, "group int, mark bigint, x binary").distinct(), "secret-examples")
    # Only as many hash ranges as hold enough examples of a group come to the driver.
    ranges = found.groupBy("group", F.shiftright("mark", 16).alias("range")).count().orderBy("group", "range").collect()
    rows = []
    for group in GROUPS:
        held = np.cumsum([r["count"] for r in ranges if r.group == group])
        last = max([r.range for r in ranges if r.group == group][: int(np.searchsorted(held, EXAMPLES)) + 1], default=-1)
        some = found.where((F.col("group") == group) & (F.shiftright("mark", 16) <= last)).collect()
        rows += sorted((r.mark, r.group, bytes(r.x)) for r in some)[:EXAMPLES]
    if not {SECRET} < {group for _, group, _ in rows}:
        return None
    return train([(group, x) for _, group, x in sorted(rows)])


def find(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """``docs`` with ``findings``: kind, start and end (exclusive, in characters), by start.

    The patterns' findings are always kept; the network adds candidates of
    kind ``model`` that overlap none of them.  Null and empty texts have an
    empty list.  A column ``findings`` is replaced; only ``text`` is read.
    """

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or "" for t in batch]
            found = [by_patterns(t) for t in texts]
            if network:
                for text, known in zip(texts, found, strict=True):
                    spans = candidates(text)
                    spans = [s for s, apart in zip(spans, _apart(spans, known), strict=True) if apart]
                    known += [(s, len(KINDS) - 1, e) for s, e in network.secrets_among(text, spans)]
            yield pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(f)] for f in found])

    return text_batches(docs).withColumn("findings", F.pandas_udf(search, FINDINGS)("text"))


def masked(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with each finding, or run of overlapping findings, replaced by ``mask``."""

    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for whole, spans in zip(texts, found, strict=True):
            parts, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += [whole[at : span["start"]], mask]
                at = max(at, span["end"])
            out.append("".join([*parts, whole[at:]]) if at else whole)
        return pd.Series(out)

    return F.when(F.size(findings) > 0, F.pandas_udf(replace, "string")(text, findings)).otherwise(text)
