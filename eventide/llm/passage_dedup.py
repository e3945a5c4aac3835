"""Repeated passages removed from documents, found by a Rabin-Karp hash of every word window.

Tasks hash the windows of their own documents and keep the earliest place of each
hash, so a passage that a third of all documents hold is sent on once per block of
documents, not once per document. Spark brings equal hashes together, in buckets
of bounded size; every place but the earliest is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import save

SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE = 2**22  # bytes of a text split into words at once
BLOCK = 1_500_000  # words whose windows a task compares before it hands them on
BUCKET_BYTES = 24 * 2**20  # text whose windows one group holds, on average
# Multipliers of the two rolling hashes: one is compared, the other picks the bucket.
COMPARED, DEALT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text (runs without ASCII white space), a piece of the text at a time."""
    data, at = (text or "").encode("utf-8", "replace"), 0
    while at < len(data):
        cut = SPACE.search(data, at + PIECE)
        end = cut.start() if cut else len(data)
        yield data[at:end].split()
        at = end


def word_hashes(text: str | None) -> np.ndarray:
    found = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in word_lists(text)]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def rolling(hashes: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """Polynomial hash of each ``size`` neighbours."""
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for at in range(size):
        total *= base
        total += hashes[at:at + n]
    return total


def packed_windows(docs: dict[tuple[int, int], np.ndarray], size: int, buckets: int) -> pd.DataFrame:
    """One row per bucket with the windows of a block of documents, and one with those known to be repeats.

    ``docs`` maps (document, twin) to its word hashes, at least ``size``, and is emptied to free memory. A row lists documents, how many
    places each has, the places, and their hashes (none for known repeats).
    """
    keys = np.array(sorted(docs), np.int64)
    lengths = np.array([len(docs[tuple(key)]) for key in keys.tolist()])
    hashes = np.concatenate([docs[tuple(key)] for key in keys.tolist()])
    docs.clear()
    whole = np.concatenate([np.arange(n) < n - size + 1 for n in lengths])
    of = np.repeat(np.arange(len(keys), dtype=np.int32), lengths - size + 1)
    start = np.concatenate([np.arange(n - size + 1, dtype=np.uint32) for n in lengths])
    whole = whole[:len(hashes) - size + 1]
    bucket = ((rolling(hashes, size, DEALT)[whole] >> np.uint64(20)) % np.uint64(buckets)).astype(np.uint32)
    window = rolling(hashes, size, COMPARED)[whole]
    del hashes, whole
    first = np.zeros(len(window), bool)
    first[np.unique(window, return_index=True)[1]] = True

    def row(bucket: int, at: np.ndarray, hashed: bool) -> tuple[int, bytes, bytes, bytes, bytes]:
        change = np.flatnonzero(np.diff(of[at], prepend=-1))
        places = start[at]
        return (bucket, keys[of[at][change]].tobytes(), np.diff(change, append=len(at)).astype(np.uint32).tobytes(),
                places.astype(np.min_scalar_type(places.max())).tobytes(), window[at].tobytes() if hashed else b"")

    sent = np.flatnonzero(first)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    cuts = np.flatnonzero(np.diff(bucket[sent])) + 1
    rows = [row(int(bucket[at[0]]), at, True) for at in np.split(sent, cuts)]
    known = np.flatnonzero(~first)
    if len(known):
        rows.append(row(int(bucket[known[0]]), known, False))
    return pd.DataFrame(rows, columns=["bucket", "docs", "counts", "places", "windows"])


def repeated(place: np.ndarray, window: np.ndarray) -> np.ndarray:
    """The places of all windows but the earliest of each hash."""
    order = np.argsort(window)
    place, window = place[order], window[order]
    groups = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]])[:len(window)])
    sizes = np.diff(groups, append=len(window))
    shared = np.repeat(sizes > 1, sizes)
    place, sizes = place[shared], sizes[sizes > 1]
    if not len(place):
        return place
    return place[place > np.repeat(np.minimum.reduceat(place, np.cumsum(sizes) - sizes), sizes)]


def later_places(rows: pd.DataFrame) -> pd.DataFrame:
    """(doc, twin, start): of the windows in one bucket, all that also start earlier."""
    keys = np.concatenate([np.frombuffer(d, np.int64).reshape(-1, 2) for d in rows["docs"]])
    keys, rank = np.unique(keys, axis=0, return_inverse=True)
    counts = [np.frombuffer(c, np.uint32) for c in rows["counts"]]
    place = np.repeat(rank.reshape(-1).astype(np.uint64) << np.uint64(32), np.concatenate(counts))
    hashed, at = np.ones(len(place), bool), 0
    for places, count, windows in zip(rows["places"], counts, rows["windows"]):
        n = int(count.sum())
        place[at:at + n] |= np.frombuffer(places, f"u{len(places) // n}")
        hashed[at:at + n] = len(windows) > 0
        at += n
    lost, place = place[~hashed], place[hashed]
    window = np.frombuffer(b"".join(rows["windows"]), np.uint64)
    # A sixteenth of the hashes is sorted at a time, so that the sorted copies stay small.
    share = window.view(np.uint8)[7::8] >> 4
    lost = np.sort(np.concatenate([lost, *(repeated(place[own], window[own]) for own in (share == n for n in range(16)))]))
    of = (lost >> np.uint64(32)).astype(np.int64)
    return pd.DataFrame({"doc": keys[of, 0], "twin": keys[of, 1], "start": (lost & np.uint64(2**32 - 1)).astype(np.int32)})


def merged(starts: np.ndarray, size: int) -> np.ndarray:
    """Windows that overlap or touch as maximal intervals: start, end, start, end and so on."""
    starts = np.unique(starts)
    cuts = np.flatnonzero(np.diff(starts) > size)
    return np.stack([starts[np.concatenate([[0], cuts + 1])], starts[np.concatenate([cuts, [-1]])] + size], axis=1).reshape(-1)


def without(text: str | None, bounds: Iterable[int] | None) -> tuple[int, str]:
    """(number of words, text of the words outside the intervals, joined by single spaces)."""
    at, kept = 0, []
    bounds = np.array([] if bounds is None else bounds, np.int64).reshape(-1, 2)
    for words in word_lists(text):
        stays = np.ones(len(words), bool)
        for start, end in np.clip(bounds - at, 0, len(words)).tolist():
            stays[start:end] = False
        at += len(words)
        kept += [b" ".join(compress(words, stays.tolist()))] if stays.any() else []
    return at, b" ".join(kept).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """One row per document: doc_id, n_words, text, removed.

    A word goes if it lies in a window of ``size`` words that also starts earlier: in a
    document with a smaller doc_id, or before it in the same one. ``removed`` lists the
    maximal runs of such words as (start, end), counted in words, end exclusive. Windows
    are judged on the input, not on what is left. The first copy of a passage stays.

    Null and empty texts have no words. A null doc_id comes before all others. Rows
    equal in doc_id and text are one document given twice and get the same result; rows
    equal in doc_id alone come in a fixed order. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("twin"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], np.ndarray] = {}
        waiting = 0
        for batch in batches:
            for *key, text in batch.itertuples(index=False):
                hashes = word_hashes(text)
                if len(hashes) >= size and tuple(key) not in held:
                    held[tuple(key)] = hashes
                    waiting += len(hashes)
                if waiting >= BLOCK:
                    yield packed_windows(held, size, buckets)
                    held, waiting = {}, 0
        if held:
            yield packed_windows(held, size, buckets)

    @F.pandas_udf("array<int>")
    def intervals(starts: pd.Series) -> pd.Series:
        return starts.map(lambda s: merged(s, size))

    @F.pandas_udf("n_words long, text string")
    def rest(texts: pd.Series, bounds: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(*row) for row in zip(texts, bounds)], columns=["n_words", "text"])

    repeats = (rows.select("doc", "twin", "text").mapInPandas(deal, "bucket long, docs binary, counts binary, places binary, windows binary")
               .groupBy("bucket").applyInPandas(later_places, "doc long, twin long, start int"))
    bounds = save(repeats.groupBy("doc", "twin").agg(F.collect_list("start").alias("starts"))
                  .select("doc", "twin", intervals("starts").alias("bounds")))
    bound = F.col("bounds")
    runs = F.transform(F.sequence(F.lit(0), F.size(bound) - 2, F.lit(2)), lambda i: F.struct(bound[i].alias("start"), bound[i + 1].alias("end")))
    return (rows.join(bounds, ["doc", "twin"], "left").select("doc_id", "bounds", rest("text", "bounds").alias("rest"))
            .select("doc_id", "rest.n_words", "rest.text", F.when(bound.isNotNull(), runs).otherwise(F.array()).alias("removed")))
