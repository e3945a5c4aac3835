"""Near duplicates by SimHash: 64-bit fingerprints, searched with a vantage-point tree.

The tree is fitted on a small sample (a few fingerprints a leaf) and sent to the tasks. Every
fingerprint goes to its own leaf and, where it lies within the search radius of
a boundary, to the leaf on the other side, so each pair within the radius meets
in at least one leaf. Leaves compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import ASCII_LOWER, hashed_sample, save
from eventide.llm.components import connected, local_components

LEAF = 2**20  # fingerprints that one leaf task compares with each other, at most
SMALL = 2**15  # fingerprints from which a leaf is worth dividing to keep more tasks busy
SEEN, SAMPLE = 32, 2**16  # fingerprints a leaf that the tree is fitted on, and how many at least
PIECE = 65_536  # shingles turned into bits at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased and words split at ASCII white space. A bit is set if it
    is set in over half of the shingles' hashes, repeats counted.
    """
    words = (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed=42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle + 1].tolist()
    ends = ends[shingle - 1:].tolist()
    bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), PIECE):
        hashes = [digest(joined[s:e], 42) for s, e in zip(starts[at:at + PIECE], ends[at:at + PIECE])]
        bits += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(starts)).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def leaf_size(total: int) -> int:
    """Fingerprints a leaf holds: few leaves mean few boundaries and few copies, but 64 keep a cluster busy."""
    return min(LEAF, max(SMALL, total // 64))


def fit_tree(sample: np.ndarray, total: int, radius: int, leaf: int) -> list[tuple]:
    """Nodes of a vantage-point tree over ``total`` fingerprints, judged by ``sample``.

    A node is (vantage, limit, near child, far child) or a leaf (parts,): members
    nearer than or at ``limit`` go near, those beyond ``limit - radius`` far. A leaf
    that no boundary divides well (a dense group of near copies) is cut into parts
    that are compared two by two, so no task's size grows with the group.
    """
    nodes: list[tuple] = []
    scale = max(1.0, total / max(1, len(sample)))
    random = np.random.default_rng(7)

    def grow(members: np.ndarray) -> int:
        at, size = len(nodes), len(members) * scale
        nodes.append((max(1, int(np.ceil(size / leaf))),))
        if size <= leaf or len(members) < 8:
            return at
        best = None
        for vantage in random.choice(members, 5):
            d = distance(members, vantage)
            limit = int(np.median(d))
            near, far = members[d <= limit], members[d > limit - radius]
            cost = len(near) ** 2 + len(far) ** 2
            if best is None or cost < best[0]:
                best = (cost, vantage, limit, near, far)
        cost, vantage, limit, near, far = best
        if max(len(near), len(far)) > 0.9 * len(members):
            return at
        nodes[at] = (np.uint64(vantage), limit, grow(near), grow(far))
        return at

    grow(sample)
    return nodes


def route(nodes: list[tuple], radius: int, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(cells, fingerprints): every fingerprint once for each cell it belongs to."""
    waiting = [(0, prints)]
    while waiting:
        at, members = waiting.pop()
        node = nodes[at]
        if not len(members):
            continue
        if len(node) > 1:
            d = distance(members, node[0])
            waiting += [(node[2], members[d <= node[1]]), (node[3], members[d > node[1] - radius])]
            continue
        part = (members * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % node[0]
        for other in range(node[0]):
            low, high = np.minimum(part, other), np.maximum(part, other)
            yield (at * 2**40 + low * 2**20 + high), members


def near_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``radius`` bits, some of them more than once.

    Of ``radius + 1`` blocks of bits such a pair shares one, so only fingerprints with
    an equal block are compared: neighbours in its order, then those two places apart, and so on.
    """
    cuts = [64 * n // (radius + 1) for n in range(radius + 2)]
    for low, high in zip(cuts, cuts[1:]):
        block = prints << np.uint64(64 - high) >> np.uint64(64 - high + low)
        order = np.argsort(block, kind="stable")
        block, ordered = block[order], prints[order]
        at, apart = np.arange(len(prints)), 1
        while len(at := at[at + apart < len(prints)]) and len(at := at[block[at] == block[at + apart]]):
            near = at[distance(ordered[at], ordered[at + apart]) <= radius]
            if len(near):
                yield order[near], order[near + apart]
            apart += 1


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(fp, root) for each distinct fingerprint linked to another one.

    ``prints`` holds distinct longs ``fp``. Tasks return one edge per member of a
    local component, never all its pairs.
    """
    total = prints.count()
    leaf = leaf_size(total)
    sample = hashed_sample(prints.select("fp"), F.col("fp"), total, max(SAMPLE, SEEN * total // leaf)).toPandas()["fp"].to_numpy(np.int64)
    nodes = fit_tree(np.sort(sample.view(np.uint64)), total, radius, leaf)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cells, members in route(nodes, radius, batch["fp"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"cell": cells, "fp": members.view(np.int64)})

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        own = cell["fp"].to_numpy(np.int64)
        root = local_components(len(own), near_pairs(own.view(np.uint64), radius))
        linked = root != np.arange(len(own))
        return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    edges = (prints.select("fp").mapInPandas(deal, "cell long, fp long")
             .groupBy("cell").applyInPandas(compare, "a long, b long"))
    return connected(edges).withColumnRenamed("node", "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id reachable. Null and blank texts have the
    fingerprint zero and link like any other. A repeated row stays a row of its
    own; a null doc_id never names a component that has another id. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = save(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")))
    prints = save(rows.groupBy("fp").agg(F.min("doc_id").alias("least")))
    roots = save(prints.join(link_fingerprints(prints, radius), "fp", "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")))
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(least, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
