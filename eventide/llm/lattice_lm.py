"""Language-model scores from a subword lattice: a text's probability over all its segmentations.

The pieces are those of an existing vocabulary; their unigram scores are learned
from the training documents. Pieces never span words, so the lattice of a text is
a chain of word lattices: each distinct word is solved once for the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import exp, log, log10

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import ASCII_LOWER, save

HOT = 50_000  # most frequent words, looked up inside the tasks that read the texts
HELD = 500_000  # distinct words a task counts before it hands them on
SMOOTH = 0.1
LOG10 = log(10)


def words(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, split at ASCII white space."""
    return (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()


def count_words(docs: DataFrame, train: Column) -> DataFrame:
    """(word, n, c): how often each word occurs in all documents and in those that ``train`` marks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[bytes, int] = defaultdict(int)
        learned: dict[bytes, int] = defaultdict(int)

        def counted() -> pd.DataFrame:
            frame = pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values()),
                                  "c": [learned.get(w, 0) for w in seen]})
            seen.clear()
            learned.clear()
            return frame

        for batch in batches:
            for text, known in zip(batch["text"], batch["train"]):
                own = words(text)
                for word in own:
                    seen[word] += 1
                if known:
                    for word in own:
                        learned[word] += 1
                if len(seen) > HELD:
                    yield counted()
        if seen:
            yield counted()

    parts = docs.select("text", train.alias("train")).mapInPandas(count, "word string, n long, c long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


class Lattice:
    """Marginal probabilities of words under unigram scores of pieces (natural logarithms)."""

    def __init__(self, scores: dict[str, float], unknown: float):
        self.scores, self.unknown = scores, unknown
        self.longest = max(map(len, scores), default=1)

    def log_probability(self, word: str) -> float:
        """Forward recursion: alpha[i] sums, in log space, every way to cut the first i characters."""
        text = "▁" + word
        get, longest, alpha = self.scores.get, self.longest, [0.0]
        for end in range(1, len(text) + 1):
            ways = [alpha[start] + score for start in range(max(0, end - longest), end)
                    if (score := get(text[start:end])) is not None]
            if text[end - 1] not in self.scores:  # a character without a piece is spelled in bytes
                ways.append(alpha[end - 1] + sum(get(f"<0x{b:02X}>", self.unknown) for b in text[end - 1].encode("utf-8", "replace")))
            top = max(ways)
            alpha.append(top if len(ways) == 1 else top + log(sum([exp(w - top) for w in ways])))
        return alpha[-1]


def piece_scores(counts: DataFrame, model: str, ends: int) -> tuple[dict[str, float], float]:
    """Log probabilities of the vocabulary's pieces and of the end of a text, from the training words.

    Each training word counts its usual segmentation; every piece gets a small extra count.
    """
    from sentencepiece import SentencePieceProcessor

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = SentencePieceProcessor(model_file=model)
        total = np.zeros(encoder.get_piece_size(), np.int64)
        for batch in batches:
            ids = encoder.encode(batch["word"].tolist(), num_threads=1)
            np.add.at(total, np.fromiter((i for word in ids for i in word), np.int64),
                      np.repeat(batch["c"].to_numpy(), [len(word) for word in ids]))
        used = np.nonzero(total)[0]
        yield pd.DataFrame({"piece": used, "n": total[used]})

    found = dict(counts.where("c > 0").select("word", "c").mapInPandas(count, "piece long, n long")
                 .groupBy("piece").agg(F.sum("n")).collect())  # at most one row per piece of the vocabulary
    encoder = SentencePieceProcessor(model_file=model)
    size = encoder.get_piece_size()
    everything = log(sum(found.values()) + ends + SMOOTH * (size + 1))
    scores = {encoder.id_to_piece(i): log(found.get(i, 0) + SMOOTH) - everything
              for i in range(size) if not (encoder.is_control(i) or encoder.is_unknown(i))}
    return scores, log(ends + SMOOTH) - everything


def frequent(lexicon: DataFrame) -> DataFrame:
    """At most HOT words, the most frequent ones: those above the lowest count that leaves no more."""
    grade = F.floor(F.log2("n") * 8).cast("int")
    left, least = HOT, None
    for at, size in sorted(lexicon.groupBy(grade.alias("grade")).count().collect(), reverse=True):
        left -= size
        if left < 0:
            break
        least = at
    return lexicon.where(grade >= least) if least is not None else lexicon.limit(0)


def score_texts(docs: DataFrame, held_out: Column, model: str) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words of a text and one end. ``score`` is the log10 probability of
    the text, summed over all segmentations into pieces of the sentencepiece ``model``;
    ``base_score`` is that of a smoothed word unigram model. Both learn from the rows
    that ``held_out`` does not mark; n_known counts tokens that occur there. A null or
    empty text is an end alone. A repeated row is scored again (and counts again in
    training); other columns are ignored.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    counts = save(count_words(docs, ~held_out))
    ends = docs.where(~held_out).count()
    tokens, distinct = counts.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + ends, distinct + bool(ends)
    pieces, end_score = piece_scores(counts, model, ends)
    base = lambda c: F.log10((c + SMOOTH) / (tokens + SMOOTH * (distinct + 1)))

    @F.pandas_udf("double")
    def lattice(batch: pd.Series) -> pd.Series:
        solver = Lattice(pieces, -log(1e9))
        return pd.Series([solver.log_probability(word) / LOG10 for word in batch])

    lexicon = save(counts.select("word", "n", (F.col("c") > 0).cast("long").alias("known"),
                                 base(F.col("c")).alias("base"), lattice("word").alias("score")))
    hot = frequent(lexicon).toPandas()
    hot = {word.encode(): i for i, word in enumerate(hot["word"])}, hot[["known", "base", "score"]].to_numpy(np.float64)
    shared = docs.sparkSession.sparkContext.broadcast(hot)
    columns = ["doc", "held_out", "n_tokens", "known", "base", "score", "rare"]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, values = shared.value
        for batch in batches:
            rows = []
            for doc, text, held in zip(batch["doc"], batch["text"], batch["held_out"]):
                own = words(text)
                at = [places.get(word, -1) for word in own]
                sums = values[[i for i in at if i >= 0]].sum(axis=0)
                rows.append((doc, held, len(own) + 1, *sums, [w.decode() for w, i in zip(own, at) if i < 0]))
            yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema["doc_id"].dataType
    read = docs.select(F.col("doc_id").cast("string").alias("doc"), "text", held_out.alias("held_out")).mapInPandas(
        look_up, "doc string, held_out boolean, n_tokens long, known double, base double, score double, rare array<string>")
    # A document without rare words keeps one row, whose word is its own, so such rows spread as well.
    each = (read.withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc", "held_out", "n_tokens", "known", "base", "score", F.posexplode_outer("rare").alias("at", "word"))
            .withColumn("first", F.coalesce(F.col("at") == 0, F.lit(True)))
            .withColumn("word", F.coalesce("word", F.concat(F.lit(" "), F.col("row").cast("string")))))
    rare = lexicon.select("word", *(F.col(c).alias(f"{c}_") for c in ("known", "base", "score")))
    both = lambda c: (F.sum(F.coalesce(f"{c}_", F.lit(0.0))) + F.sum(F.when(F.col("first"), F.col(c)).otherwise(0.0)))
    totals = each.join(rare, "word", "left").groupBy("row", "doc", "held_out", "n_tokens").agg(
        *(both(c).alias(c) for c in ("known", "base", "score")))
    return totals.select(
        F.col("doc").cast(kind).alias("doc_id"), "held_out", "n_tokens",
        (F.col("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + base(F.lit(ends))).alias("base_score"),
        (F.col("score") + end_score / LOG10).alias("score"))
