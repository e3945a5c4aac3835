"""Quality classifier: attention-based multiple-instance learning over a document's passages.

Only whole documents have labels. Every passage is encoded, gated attention learns
how much each passage counts, and the weighted passage representation is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import labelled_sample, logistic

PASSAGE = 1000  # bytes of a passage, up to the next space
PAIRS = 256  # buckets for pairs of neighbouring bytes
SHAPES = 6  # further features of a passage
TRAIN_DOCS = 3000  # labelled documents of either class to learn from, at most
TRAIN_PARTS = 64  # encodings held of one document to learn from; those of neighbouring passages are averaged beyond


def passages(text: str | None) -> Iterator[bytes]:
    """A whole text in pieces of about PASSAGE bytes; an empty text is one empty piece."""
    raw, start = (text or "").encode("utf-8", "replace"), 0
    while len(raw) - start > PASSAGE and (cut := raw.find(b" ", start + PASSAGE)) > 0:
        yield raw[start:cut]
        start = cut
    yield raw[start:]


def encode(passage: bytes) -> np.ndarray:
    """Features of a passage: its byte pairs, and how its words and characters are made up."""
    out = np.zeros(PAIRS + SHAPES, np.float32)
    codes = np.frombuffer(passage, np.uint8)
    words = passage.split()
    if not words:
        return out
    pairs = (codes[:-1].astype(np.int32) * 31 + codes[1:]) % PAIRS
    out[:PAIRS] = np.sqrt(np.bincount(pairs, minlength=PAIRS) / len(codes))
    kinds = np.bincount(codes, minlength=256) / len(codes)
    out[PAIRS:] = (len(set(words)) / len(words), len(codes) / len(words) / 10, kinds[65:91].sum(), kinds[48:58].sum(),
                   kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum(), np.log(len(codes)) / 7)
    return out


def condensed(bag: np.ndarray, parts: int = TRAIN_PARTS) -> np.ndarray:
    """The encodings of all passages in at most ``parts`` rows: each is the mean of an even run of neighbours."""
    if len(bag) <= parts:
        return bag
    starts = np.arange(parts) * len(bag) // parts
    return np.add.reduceat(bag, starts) / np.diff([*starts, len(bag)])[:, None]


class AttentionModel:
    """Encoder, gated attention and output layer, trained together with Adam."""

    def __init__(self, width: int, hidden: int = 32, gate: int = 16, seed: int = 5):
        random = np.random.default_rng(seed)
        layer = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.mean, self.scale = np.zeros(width, np.float32), np.ones(width, np.float32)
        self.weights = {"encode": layer(width, hidden), "bias": np.zeros(hidden, np.float32), "tanh": layer(hidden, gate),
                        "gate": layer(hidden, gate), "attend": layer(gate), "out": layer(hidden), "shift": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts`` holds the index of each document's first passage."""
        w = self.weights
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        coded = np.tanh(x @ w["encode"] + w["bias"])
        turn, gate = np.tanh(coded @ w["tanh"]), logistic(coded @ w["gate"])
        force = (turn * gate) @ w["attend"]
        force = np.exp(force - np.maximum.reduceat(force, starts)[owner])
        weight = force / np.add.reduceat(force, starts)[owner]
        pooled = np.add.reduceat(coded * weight[:, None], starts)
        return {"owner": owner, "coded": coded, "turn": turn, "gate": gate, "weight": weight, "pooled": pooled,
                "score": logistic(pooled @ w["out"] + w["shift"])}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        wrong = weights * (f["score"] - labels) / len(labels)
        pooled = (wrong[:, None] * w["out"])[f["owner"]]
        pull = (pooled * f["coded"]).sum(axis=1)
        force = f["weight"] * (pull - np.add.reduceat(f["weight"] * pull, starts)[f["owner"]])
        mixed = force[:, None] * w["attend"]
        turn, gate = mixed * f["gate"] * (1 - f["turn"] ** 2), mixed * f["turn"] * f["gate"] * (1 - f["gate"])
        coded = (f["weight"][:, None] * pooled + turn @ w["tanh"].T + gate @ w["gate"].T) * (1 - f["coded"] ** 2)
        return {"encode": x.T @ coded, "bias": coded.sum(axis=0), "tanh": f["coded"].T @ turn, "gate": f["coded"].T @ gate,
                "attend": (f["turn"] * f["gate"]).T @ force, "out": f["pooled"].T @ wrong, "shift": wrong.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 3e-3) -> None:
        """``weights`` says how much each document counts."""
        everything = np.concatenate(bags)
        self.mean, self.scale = everything.mean(axis=0), everything.std(axis=0) + 1e-2
        bags = [(bag - self.mean) / self.scale for bag in bags]
        random, step = np.random.default_rng(11), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = random.permutation(len(bags))
            for at in range(0, len(order), batch):
                own = order[at:at + batch]
                some = [bags[i] for i in own]
                starts = np.cumsum([0, *map(len, some[:-1])])
                step += 1
                for k, g in self.gradients(np.concatenate(some), starts, labels[own], weights[own]).items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - (rate * first[k] / (1 - 0.9 ** step) / (
                        np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward((np.concatenate(bags) - self.mean) / self.scale, starts)["score"]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AttentionModel:
    """Learn from a bounded sample of labelled documents (TRAIN_DOCS of either class)."""

    @F.pandas_udf("binary")
    def coded(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            out.append(condensed(np.stack([encode(p) for p in passages(text)])).astype(np.float16).tobytes())
        return pd.Series(out)

    rows = labelled_sample(docs, labels, label, TRAIN_DOCS).select(coded("text").alias("bag"), "label", "weight").orderBy(F.xxhash64("bag")).toPandas()
    model = AttentionModel(PAIRS + SHAPES)
    if rows["label"].nunique() == 2:
        bags = [np.frombuffer(b, np.float16).astype(np.float32).reshape(-1, PAIRS + SHAPES) for b in rows["bag"]]
        known, weights = rows["label"].to_numpy(np.float32), rows["weight"].to_numpy(np.float32)
        share = np.average(known, weights=weights)
        model.weights["shift"] = np.array([np.log(share / (1 - share))], np.float32)  # the class ratio need not be learned
        model.fit(bags, known, weights)
    else:  # nothing to tell apart: every text gets the only label there is, or 0.5
        model.weights["out"] = model.weights["out"] * 0
        model.weights["shift"] = np.array([0 if rows.empty else 8 * rows["label"][0] - 4], np.float32)
    return model


def quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1, higher where ``label`` 1 is likelier.

    ``labels`` (doc_id and ``label``) holds the rows to learn from. Whole texts are
    scored; a null text counts as empty, and an empty text gets a score like any other.
    """
    model = train(docs, labels, label)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = []
        for at in range(0, len(texts), 200):
            bags = [np.stack([encode(p) for p in passages(text)]) for text in texts.iloc[at:at + 200]]
            scores.append(model.score(bags))
        return pd.Series(np.concatenate(scores or [np.zeros(0)]).astype(np.float64))

    return score
