"""How the sources of a language differ in the words they use, from an inverted index built in one pass.

Tasks index their documents in memory and, when that is full, spill a run: the
postings of each shard of terms, sorted. Merging a shard's runs gives the frequency
of each term in each source. Sources are then compared from these frequencies alone:
a pair starts with what it would score if neither source used any term, and each term
that one of them uses adds its correction.

Shares are whole billionths and every step is integer arithmetic, so results do not
depend on how the documents are split.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import merge
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import UPPER, save

POSTINGS = 1_000_000  # postings that a task holds in memory before it spills a run
SHARD_BYTES = 48 * 2**20  # text whose terms one shard holds, on average
PIECE = 2**22  # bytes of a text split into terms at once
CHUNK = 10_000  # terms compared at once
# ASCII characters that end a term; letters and everything beyond ASCII make terms up.
BREAKS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TERMS = bytes.maketrans(UPPER.encode() + BREAKS, UPPER.lower().encode() + b" " * len(BREAKS))

# (lang, source) -> (uses of each term, documents with each term)
Index = dict[tuple[str, str], tuple[Counter, Counter]]


def add(index: Index, lang: str, source: str, text: str) -> int:
    """Index one document; returns how many postings that added."""
    uses, docs = index.setdefault((lang, source), (Counter(), Counter()))
    before, seen, at = len(uses), set(), 0
    plain = text.encode("utf-8", "replace").translate(TERMS)
    while at < len(plain):
        end = plain.find(b" ", at + PIECE)
        end = len(plain) if end < 0 else end
        terms = plain[at:end].split()
        uses.update(terms)
        seen.update(terms)
        at = end
    docs.update(seen)
    return len(uses) - before


def spilled(index: Index, shards: int) -> pd.DataFrame:
    """A run: the terms of each group of documents and shard, in order, with their counts."""
    rows = []
    for (lang, source), (uses, docs) in index.items():
        dealt: dict[int, list[bytes]] = {}
        for term in sorted(uses):
            dealt.setdefault(xxhash.xxh3_64_intdigest(term) % shards, []).append(term)
        rows += [(lang, shard, source, [t.decode() for t in terms], [uses[t] for t in terms], [docs[t] for t in terms])
                 for shard, terms in dealt.items()]
    return pd.DataFrame(rows, columns=["lang", "shard", "source", "terms", "uses", "docs"])


def frequencies(runs: pd.DataFrame, least: int) -> pd.DataFrame:
    """Uses of each term by source, from the merged runs of a shard; only terms in at least ``least`` documents."""
    streams = [zip(terms.tolist(), repeat(source), uses.tolist(), docs.tolist())
               for source, terms, uses, docs in zip(runs["source"], runs["terms"], runs["uses"], runs["docs"])]
    rows = []
    for term, postings in groupby(merge(*streams), key=itemgetter(0)):
        total, found = 0, {}
        for _, source, uses, docs in postings:
            total += docs
            found[source] = found.get(source, 0) + uses
        if total >= least:
            rows.append((term, list(found), list(found.values())))
    frame = pd.DataFrame(rows, columns=["term", "sources", "uses"])
    return frame.assign(lang=runs["lang"].iloc[0], shard=runs["shard"].iloc[0])[["lang", "shard", "term", "sources", "uses"]]


def shares(counts: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * kept)), by long division so that nothing overflows."""
    whole = total + 2 * kept
    rest, found = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compared(terms: pd.DataFrame, lang: pd.Series, shard: int, top: int) -> pd.DataFrame:
    """(source, part, item, value): what a shard's terms add to each pair, and the terms each source overuses most.

    ``lang`` holds the language's sources, their total uses and its number of kept terms.
    """
    names, totals, kept = list(lang["sources"]), np.asarray(lang["totals"], np.int64), int(lang["kept"])
    place, size = {name: at for at, name in enumerate(names)}, len(names)
    pairs, rows = np.zeros((size, size), np.int64), []
    if kept:
        unused = shares(np.zeros(size, np.int64), totals, kept)
        apart = divergence(unused[:, None], unused)
        pairs += apart * kept if shard == 0 else 0
    for start in range(0, len(terms), CHUNK):
        chunk = terms.iloc[start:start + CHUNK]
        counts, words = np.zeros((len(chunk), size), np.int64), chunk["term"].to_numpy()
        for at, (sources, uses) in enumerate(zip(chunk["sources"], chunk["uses"])):
            counts[at, [place[s] for s in sources]] = uses
        p, q = shares(counts, totals, kept), shares(counts.sum(axis=1), totals.sum(), kept)
        for own in range(size):
            used = counts[:, own] > 0
            change = divergence(p[used, own, None], p[used]) - apart[own]
            pairs[own] += change.sum(axis=0)
            pairs[:, own] += (change * (counts[used] == 0)).sum(axis=0)
            over = np.flatnonzero(used & (p[:, own] > q))
            value = divergence(p[over, own], q[over])
            if len(over) > top:
                high = value >= np.partition(value, -top)[-top]
                over, value = over[high], value[high]
            best = sorted(zip((-value).tolist(), words[over]))[:top]
            rows += [(names[own], "term", word, -v) for v, word in best]
    if shard == 0 or len(terms):
        rows += [(names[a], "pair", names[b], int(pairs[a, b])) for a in range(size) for b in range(size) if a != b]
    return pd.DataFrame(rows, columns=["source", "part", "item", "value"])


def audit(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Columns: lang, source, part, item, value, rank. Part ``pair`` holds every other source
    of the language with its distance. Part ``term`` holds the ``top`` terms that a source uses more
    than its language does, by their share of the distance. Ranks start at 1; equal values
    are in the order of their items.

    Terms are runs of letters and characters beyond ASCII, with A-Z lower-cased. Only terms
    in at least ``least`` documents of a language count. Null text, lang and source are
    read as empty; a source without any term still takes part. Repeated rows count again,
    other columns are ignored, and an empty table gives an empty result. A task holds one
    number for each pair of a language's sources, as the result does.
    """
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = max(1, -(-(filled.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES))

    def index_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: Index = {}
        held = 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                held += add(index, *row)
                if held >= POSTINGS:
                    yield spilled(index, shards)
                    index, held = {}, 0
        yield spilled(index, shards)

    def compare(key: tuple, terms: pd.DataFrame, langs: pd.DataFrame) -> pd.DataFrame:
        return compared(terms, langs.iloc[0], int(key[1]), top).assign(lang=key[0])[["lang", "source", "part", "item", "value"]]

    counted = save(
        filled.mapInPandas(index_blocks, "lang string, shard long, source string, terms array<string>, uses array<long>, docs array<long>")
        .groupBy("lang", "shard").applyInPandas(
            lambda runs: frequencies(runs, least), "lang string, shard long, term string, sources array<string>, uses array<long>"))
    totals = (counted.select("lang", F.explode(F.arrays_zip("sources", "uses")).alias("posting"))
              .groupBy("lang", F.col("posting.sources").alias("source")).agg(F.sum("posting.uses").alias("total")))
    group = F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))))
    langs = (filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").groupBy("lang").agg(group.alias("groups"))
             .join(counted.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
             .select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.col("groups.source").alias("sources"),
                     F.col("groups.total").alias("totals"), F.coalesce("kept", F.lit(0)).alias("kept")))
    found = counted.groupBy("lang", "shard").cogroup(langs.groupBy("lang", "shard")).applyInPandas(
        compare, "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
