"""Toxicity from a weighted finite-state grammar over clauses.

Words become symbols (insult, threat, target, negation, reported speech). Small
transducers weaken insults that are negated or only reported and strengthen those
aimed at someone; composed, they read a clause once and give its weight. The insult
stems are learned from labelled documents, so they cover inflected and new words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import labelled_sample, logistic, save

TRAIN_DOCS = 4000  # labelled documents of either class to learn from, at most
CHANCE = 100  # how much rarer than one in all candidates a stem's evidence must be by chance
SHORTEST, LONGEST = 3, 12  # letters of a stem
WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:,\n]+")

# Words of English, German, French and Spanish that steer the grammar.
NEGATION = "not never no without nicht nie kein keine ohne pas jamais aucun sans nunca jamás ningún sin".split()
REPORTED = "said says wrote writes called quoted sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó".split()
TARGET = "you your they them he him she du dich ihr euch tu toi vous ils eux tú usted ustedes ellos".split()
THREAT = "kill hurt destroy punish töten verletzen vernichten tuer blesser détruire matar herir destruir".split()


@dataclass(frozen=True)
class Transducer:
    """Deterministic: ``arcs[state, symbol]`` is (next state, symbol written, weight).

    A symbol without an arc is written as it is, with no weight, and leads to
    ``rest[state]`` (by default the state stays).
    """

    arcs: dict
    rest: dict

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol)) or (self.rest.get(state, state), symbol, 0.0)

    def then(self, other: Transducer, symbols: str) -> Transducer:
        """The transducer that feeds this one's output to ``other``, over the pairs of states it can reach."""
        arcs, waiting, seen = {}, [(0, 0)], {(0, 0)}
        number = {(0, 0): 0}
        while waiting:
            pair = waiting.pop()
            for symbol in symbols:
                a, written, gain = self.step(pair[0], symbol)
                b, final, more = other.step(pair[1], written)
                if (a, b) not in seen:
                    seen.add((a, b))
                    number[a, b] = len(number)
                    waiting.append((a, b))
                arcs[number[pair], symbol] = (number[a, b], final, gain + more)
        return Transducer(arcs, {})


def grammar() -> Transducer:
    """Symbols: o other, i insult, t threat, y target, n negation, r reported speech; w a weakened insult."""
    # A negation weakens an insult or threat among the next three words.
    negation = Transducer({**{(s, "n"): (3, "o", 0.0) for s in range(4)},
                           **{(s, x): (s - 1, "w", 0.0) for s in (1, 2, 3) for x in "it"}}, {3: 2, 2: 1, 1: 0})
    # Reported speech weakens what follows in its clause.
    reported = Transducer({(0, "r"): (1, "o", 0.0), (1, "i"): (1, "w", 0.0), (1, "t"): (1, "o", 0.0)}, {})
    # A threat needs a target before or after it; an insult counts by itself, and more with a target.
    scored = Transducer({
        (0, "i"): (1, "i", 1.0), (0, "w"): (0, "w", 0.5), (0, "t"): (2, "t", 0.0), (0, "y"): (3, "y", 0.0),
        (1, "i"): (1, "i", 1.0), (1, "w"): (1, "w", 0.5), (1, "t"): (2, "t", 0.0), (1, "y"): (3, "y", 0.25),
        (2, "i"): (1, "i", 1.0), (2, "w"): (2, "w", 0.5), (2, "y"): (3, "y", 1.0),
        (3, "i"): (3, "i", 1.25), (3, "w"): (3, "w", 0.5), (3, "t"): (3, "t", 1.0)}, {})
    return negation.then(reported, "oityn" + "rw").then(scored, "oitynrw")


class ClauseScorer:
    """Weights of the clauses of a text in which an insult stem or a threat occurs."""

    def __init__(self, stems: dict[str, float]):
        self.machine, self.stems = grammar(), stems
        self.fixed = {w: s for s, words in (("n", NEGATION), ("r", REPORTED), ("y", TARGET), ("t", THREAT)) for w in words}
        insults = "|".join(map(re.escape, sorted(stems, key=len, reverse=True))) or "(?!)"
        self.insult = re.compile(insults)
        # Words end where WORD ends them: at underscores and digits too.
        self.any = re.compile(rf"(?<![^\W\d_])(?:{insults}|(?:{'|'.join(THREAT)})(?![^\W\d_]))")

    def clause(self, words: list[str]) -> float:
        """The grammar's weight of a clause; an insult's arcs count as much as its stem tells."""
        state, total = 0, 0.0
        for word in words:
            symbol, sure = self.fixed.get(word), 1.0
            if not symbol:
                stem = self.insult.match(word)
                symbol, sure = ("i", self.stems[stem[0]]) if stem else ("o", 1.0)
            state, _, weight = self.machine.step(state, symbol)
            total += weight * sure
        return total

    def text(self, text: str | None) -> tuple[float, float]:
        """(sum, largest) of the clause weights."""
        low = (text or "").lower()
        if not self.any.search(low):
            return 0.0, 0.0
        weights = [self.clause(WORD.findall(c)) for c in CLAUSE.split(low) if self.any.search(c)]
        return sum(weights), max(weights)


def beginnings(text: str) -> set[str]:
    return {word[:n] for word in set(WORD.findall(text.lower())) for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def evidence(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """Log likelihood ratio that documents with a stem have label 1 more often than all do."""
    part = np.clip(toxic / np.maximum(toxic + clean, 1), rate, 1 - 1e-9)
    return toxic * np.log(part / rate) + clean * np.log((1 - part) / (1 - rate))


def evidence_sql(rate: float) -> Column:
    """``evidence`` of the columns toxic and clean, to choose stems before any of them leaves Spark."""
    toxic, clean = F.col("toxic"), F.col("clean")
    part = F.least(F.greatest(toxic / F.greatest(toxic + clean, F.lit(1.0)), F.lit(rate)), F.lit(1 - 1e-9))
    return toxic * F.log(part / rate) + clean * F.log((1 - part) / (1 - rate))


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word beginnings that tell label 1 from label 0, with weights from 0 to 1.

    Stems must be telling beyond chance. Each choice explains the most documents
    that no earlier one does; of equal choices the longest wins.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update(beginnings(text))
        if seen[0] or seen[1]:
            stems = list(seen[0] | seen[1])
            yield pd.DataFrame({"stem": stems, "clean": [seen[0][s] for s in stems], "toxic": [seen[1][s] for s in stems]})

    size = {r.label: (r.n, r.weight) for r in sample.groupBy("label").agg(F.count("*").alias("n"), F.max("weight").alias("weight")).collect()}
    if len(size) < 2:
        return {}
    (n_clean, of_clean), (n_toxic, of_toxic) = size[0], size[1]  # rows of each class, and what a row of it counts
    rate = n_toxic * of_toxic / (n_clean * of_clean + n_toxic * of_toxic)
    counts = save(sample.mapInPandas(count, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
        .select("stem", (F.col("clean") * of_clean).alias("clean"), (F.col("toxic") * of_toxic).alias("toxic")).where("toxic > 2 * clean"))
    beyond = float(np.log(CHANCE * max(1, counts.count())))
    counts = counts.where(evidence_sql(rate) > beyond).orderBy((F.col("toxic") - 2 * F.col("clean")).desc(), F.length("stem").desc(), "stem").toPandas()
    place = {stem: i for i, stem in enumerate(counts["stem"])}

    @F.pandas_udf("array<int>")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([[place[s] for s in beginnings(t) if s in place] for t in texts])

    rows = sample.where("label = 1").select(known("text").alias("has")).toPandas()["has"]
    has = np.zeros((len(rows), len(place)), bool)
    for i, stems in enumerate(rows):
        has[i, stems] = True
    clean, length = counts["clean"].to_numpy(float), counts["stem"].str.len().to_numpy()
    weights = np.clip(np.log((counts["toxic"] + 0.5) / (clean + 0.5)) / 4, 0, 1)
    chosen = {}
    while has.any():
        gain = evidence(has.sum(axis=0) * of_toxic, clean, rate)
        best = max(range(len(gain)), key=lambda k: (gain[k], length[k]))
        if gain[best] <= 0:
            break
        chosen[counts["stem"][best]] = float(weights[best])
        has = has[~has[:, best]]
    return chosen


def fit_line(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Logistic regression weights (with a constant at the end), by Newton's method; a row counts ``counts`` times."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ w)
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(curve, x.T @ (counts * (p - y)) + ridge * w)
    return w


def features(total: np.ndarray, largest: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(total), np.minimum(largest, 1.0)])


def toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1, higher where ``label`` 1 is likelier.

    ``labels`` (doc_id and ``label``) holds the rows to learn from; a bounded sample
    of them is used (TRAIN_DOCS of either class). Without both classes the grammar's
    own weights decide. Whole texts are scored; a null text counts as empty, and an
    empty text gets a score like any other.
    """
    sample = save(labelled_sample(docs, labels, label, TRAIN_DOCS).dropDuplicates(["text"]))
    stems = learn_stems(sample)

    @F.pandas_udf("total double, largest double")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        scorer = ClauseScorer(stems)
        return pd.DataFrame([scorer.text(t) for t in texts], columns=["total", "largest"])

    seen = sample.select(weigh("text").alias("w"), "label", "weight").select("w.*", "label", "weight").toPandas()
    line = np.array([1.0, 4.0, -3.0])
    if seen["label"].nunique() == 2:
        line = fit_line(features(seen["total"].to_numpy(), seen["largest"].to_numpy()), seen["label"].to_numpy(), seen["weight"].to_numpy())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = ClauseScorer(stems)
        found = np.array([scorer.text(t) for t in texts]).reshape(-1, 2)
        return pd.Series(logistic(features(found[:, 0], found[:, 1]) @ line[:2] + line[2]))

    return score
