"""Benchmark decontamination with a positional inverted index, in DataFrame operations only.

Test items are cut into word windows. The index holds postings of each window's
rarest term: document, position, and the words around it. A window occurs where
its offset from that posting lines up with its other terms, so the long posting
lists of common words are never stored or read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import UPPER, save

# ASCII characters that separate words; digits, letters and everything beyond ASCII make words up.
BREAKS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
WINDOWS = 20_000  # test windows searched in one pass over the documents; each pass broadcasts that many


def split_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + BREAKS, UPPER.lower() + " " * len(BREAKS))
    return F.array_remove(F.split(plain, " "), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(phrase, items): every distinct window of ``size`` words with the ids of the items it is from.

    An item with fewer words, but at least one, is one window.
    """
    words, n = F.col("words"), F.size("words")
    return (items.select(F.col("item_id").cast("string").alias("item"), split_words(F.col("text")).alias("words"))
            .where(n > 0)
            .select("item", "words", F.explode(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))).alias("at"))
            .select("item", F.slice(words, F.col("at"), size).alias("phrase"))
            .groupBy("phrase").agg(F.sort_array(F.collect_set("item")).alias("items")))


def rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(term, anchors): for each term, the windows of which it is the rarest, as (offset, phrase, items).

    Rarity is the count over all documents. Windows with a term that no document has are left out.
    """
    terms = windows.select("phrase", "items", F.posexplode("phrase").alias("offset", "term"))
    words = docs.select(F.explode(split_words(F.col("text"))).alias("term"))
    counts = words.join(F.broadcast(terms.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("n"))
    place = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")
    return (terms.join(counts, "term", "left").groupBy("phrase").agg(F.min(place).alias("rarest"), F.first("items").alias("items"))
            .where("rarest.n > 0")
            .groupBy("rarest.term").agg(F.collect_list(F.struct("rarest.offset", "phrase", "items")).alias("anchors")))


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The index: (row, doc_id, n_words, at, start, around, and the columns of ``terms``).

    One posting for each occurrence of a term, with up to ``reach`` words on either
    side (``around`` begins at word ``start``), and one row without a term for
    every document, which carries its length.
    """
    words = F.col("words")
    read = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", split_words(F.col("text")).alias("words"))
    each = read.select("row", "doc_id", "words", F.posexplode_outer("words").alias("at", "term"))
    found = each.join(F.broadcast(terms), "term", "left").where("anchors IS NOT NULL OR at = 0 OR at IS NULL")
    start = F.greatest(F.col("at") - reach, F.lit(0))
    return found.select(
        "row", "doc_id", F.when(F.coalesce("at", F.lit(0)) == 0, F.size(words)).alias("n_words"), "at", start.alias("start"),
        F.when(F.col("anchors").isNotNull(), F.slice(words, start + 1, F.col("at") - start + reach + 1)).alias("around"), "anchors")


def matches(exact: bool) -> Column:
    """Windows that occur at a posting, as (start, end, items): word for word, or with all terms near by."""
    around, at = F.col("around"), F.col("at")

    def fits(anchor: Column) -> Column:
        first = at - anchor["offset"]
        lined_up = F.slice(around, F.greatest(first - F.col("start") + 1, F.lit(1)), F.size(anchor["phrase"])) == anchor["phrase"]
        return (first >= 0) & lined_up if exact else F.size(F.array_except(anchor["phrase"], around)) == 0

    return F.transform(F.filter("anchors", fits), lambda a: F.struct(
        (at - a["offset"]).alias("start"), (at - a["offset"] + F.size(a["phrase"])).alias("end"), a["items"].alias("items")))


def covered(spans: Column) -> Column:
    """How many words lie in at least one of the (start, end, ..) spans, which are sorted."""
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
        F.greatest(acc["end"], s["end"]).alias("end"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])


def decontaminate(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items, near_items.

    A document word is hit if it lies in an occurrence of a window of ``size``
    consecutive item words; ``items`` are the ids of the items those windows are
    from. ``near_items`` counts the items of which a window's terms all stand close
    to its rarest one, in any order. Null texts have no words. A repeated row is
    reported again. Other columns are ignored; without items nothing is hit.
    """
    windows = save(item_windows(items, size))
    passes = max(1, -(-windows.count() // WINDOWS))
    found = []
    for turn in range(passes):
        block = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == turn)
        found.append(save(postings(docs, save(rarest_terms(docs, block)), size - 1)))
    index = found[0]
    for more in found[1:]:
        index = index.unionAll(more)
    flat = lambda c: F.flatten(F.collect_list(c))
    empty = F.array().cast("array<string>")
    return (index.select("row", "doc_id", "n_words", matches(True).alias("exact"),
                         F.flatten(F.transform(matches(False), lambda m: m["items"])).alias("near"))
            .groupBy("row", "doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.sort_array(flat("exact")).alias("exact"),
                                          flat("near").alias("near"))
            .select("doc_id", "n_words", covered(F.col("exact")).cast("long").alias("n_hit"),
                    F.coalesce(F.sort_array(F.array_distinct(F.flatten(F.transform("exact", lambda m: m["items"])))), empty).alias("items"),
                    F.size(F.array_distinct("near")).cast("long").alias("near_items")))
