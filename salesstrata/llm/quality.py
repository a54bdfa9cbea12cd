"""A document quality classifier that weighs passages by attention.

Labels exist for whole documents only, while often just a few passages make a
document poor.  Each passage is encoded from its letter and word statistics,
a gated attention network learns from the document labels how much each
passage counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.tables import text_batches

# Longest passage in characters; longer lines are cut into several.
PASSAGE_CHARS = 600
# Expected number of labelled documents of each class that training reads.
TEXTS_PER_LABEL = 2000

HIDDEN = 24
GATE = 12
STEPS = 300
RATE = 0.01

# Kinds of characters whose shares describe a passage.
KINDS = ["lower", "upper", "digit", "space", ".,;:", "!?", "|", "%$&*#@^~", "other"]
FEATURES = len(KINDS) + 5


def kind_table() -> np.ndarray:
    """The position in ``KINDS`` of each code point."""

    def kind(c: str) -> int:
        tests = [c.islower(), c.isupper(), c.isdigit(), c.isspace()]
        return tests.index(True) if any(tests) else next((i for i, k in enumerate(KINDS) if i >= 4 and c in k), len(KINDS) - 1)

    return np.fromiter((kind(chr(i)) for i in range(0x110000)), np.uint8, 0x110000)


def passages(text: str | None) -> list[str]:
    """The lines of a text, long ones in pieces; an empty text is one empty passage."""
    out = []
    for line in (text or "").split("\n"):
        out += [line[i : i + PASSAGE_CHARS] for i in range(0, len(line), PASSAGE_CHARS)]
    return out or [""]


def encode(text: str | None, kinds: np.ndarray) -> np.ndarray:
    """A row of features for each passage."""
    parts = passages(text)
    sizes = np.array([len(p) for p in parts])
    found = kinds[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(parts)), sizes)
    counts = np.bincount(owner * len(KINDS) + found, minlength=len(parts) * len(KINDS)).reshape(len(parts), -1)
    words = [p.split() for p in parts]
    number = np.array([len(w) for w in words])
    different = np.array([len(set(w)) for w in words])
    shares = counts / np.maximum(sizes, 1)[:, None]
    more = [np.log1p(sizes) / 6, sizes == 0, different / np.maximum(number, 1), sizes / np.maximum(number, 1) / 10, np.log1p(number - different) / 4]
    return np.column_stack([np.sqrt(shares), *more]).astype(np.float32)


class AttentionModel:
    """Gated attention over passages; trained with Adam on the log loss of document labels."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, HIDDEN), "view": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "weigh": (GATE,), "score": (HIDDEN + 1,)}
        self.p = {k: random.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        p, sizes = self.p, np.diff(np.append(starts, len(x)))
        x = np.column_stack([x, np.ones(len(x))])
        h = np.tanh(x @ p["encode"])
        view, gate = np.tanh(h @ p["view"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (view * gate) @ p["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.column_stack([np.add.reduceat(a[:, None] * h, starts), np.ones(len(starts))])
        y = 1 / (1 + np.exp(-np.clip(z @ p["score"], -30, 30)))
        return {"x": x, "h": h, "view": view, "gate": gate, "a": a, "z": z, "y": y, "sizes": sizes}

    def predict(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each document; its passages begin at ``starts``."""
        return self._forward(x, starts)["y"]

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        p = self.p
        mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        weights = weights / weights.sum()
        for step in range(1, STEPS + 1):
            f = self._forward(x, starts)
            d_y = weights * (f["y"] - labels)
            d_z = np.repeat(d_y[:, None] * p["score"][:-1], f["sizes"], axis=0)
            pull = (d_z * f["h"]).sum(axis=1)
            d_e = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, starts), f["sizes"]))
            d_view = d_e[:, None] * p["weigh"] * f["gate"] * (1 - f["view"] ** 2)
            d_gate = d_e[:, None] * p["weigh"] * f["view"] * f["gate"] * (1 - f["gate"])
            d_h = f["a"][:, None] * d_z + d_view @ p["view"].T + d_gate @ p["gate"].T
            slopes = {
                "encode": f["x"].T @ (d_h * (1 - f["h"] ** 2)),
                "view": f["h"].T @ d_view,
                "gate": f["h"].T @ d_gate,
                "weigh": (f["view"] * f["gate"]).T @ d_e,
                "score": f["z"].T @ d_y,
            }
            for k, slope in slopes.items():
                slope = slope + 1e-5 * p[k]
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.001 * (slope**2 - square[k])
                p[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def _stacked(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])


def learn(docs: DataFrame, labels: DataFrame, texts: int = TEXTS_PER_LABEL) -> AttentionModel | None:
    """A model from the texts of ``docs`` and the ``quality`` (0 or 1) of the same ``doc_id`` in ``labels``.

    Reads about ``texts`` documents of each label, picked by a hash of their
    ids, and weighs them so that both labels keep their share of all labels.
    Gives None if there is nothing to learn from.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    if not counts:
        return None
    limit = F.when(F.col("quality") == 1, texts / counts.get(1, 1)).otherwise(texts / counts.get(0, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit * (1 << 30))

    kinds = kind_table()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch.quality, "x": [encode(t, kinds).tobytes() for t in batch.text]})

    rows = text_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = rows.mapInPandas(encoded, "quality int, x binary").collect()
    if not found:
        return None
    y = np.array([r.quality for r in found])
    x, starts = _stacked([np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in found])
    weights = np.array([counts[q] / (y == q).sum() for q in y])
    model = AttentionModel()
    model.fit(x, starts, y, weights)
    return model


def classify(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``docs`` with ``score``: the probability, 0 to 1, that a document is of good quality.

    Null and empty texts are scored as one empty passage.  Without a model
    every score is 0.5.  A column of this name is replaced; only ``text`` is
    read.
    """
    kinds = kind_table()

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = []
            for start in range(0, len(texts), 256):
                rows = [encode(t, kinds) for t in texts[start : start + 256]]
                scores.append(model.predict(*_stacked(rows)) if model else np.full(len(rows), 0.5))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return text_batches(docs).withColumn("score", F.pandas_udf(predict, "double")("text"))
