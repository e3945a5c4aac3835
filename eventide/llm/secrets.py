"""Secret scan: candidate strings judged by how many owners and different texts of the whole corpus hold them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, keyed, looked_up, save

# What counts as a secret by form alone, with the least length of its value.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
ACCESS_LEAST = 20
HEX = re.compile(r"[0-9a-f]{24,}")
# Other long strings of letters and digits; they count only if they are not widely copied.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "opaque")  # in the order in which spans at one place are listed
FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every candidate in a text, in order; positions are code points."""
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LEAST]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    at = 0  # spans before it end before this match and all later ones
    for m in OPAQUE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def digest(value: str) -> str:
    return hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=16).hexdigest()


def find_secrets(docs: DataFrame, owner: str = "source", few: int = 5) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, kind, end, value, owners, repositories, live).

    ``value`` is a digest. Owners and repositories count where the same value occurs in the whole corpus;
    all copies of one text are one repository. A value is a copied example if more than
    ``few`` owners and more than ``few`` repositories hold it, else its spans are live. Kinds follow ``KINDS``; a span of the last kind is kept only
    if it is live. Null and empty texts have no spans, a null owner counts as one
    owner, a repeated row is reported again and other columns are ignored.
    """

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        # Values leave the task as digests only.
        return pd.Series([[(start, kind, end, digest(value)) for start, kind, end, value in candidates(text)] for text in texts])

    text = F.coalesce("text", F.lit(""))
    rows = save(docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                            F.xxhash64(text).alias("repository"), scan(text).alias("found")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    each = rows.select("row", "owner", "repository", F.explode("found").alias("at")).select("*", F.col("at.value").alias("value"))
    # Counted in two steps: one widely copied value spreads over its holders before they are counted.
    count = lambda of, name: each.groupBy("value", of).agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("*").alias(name))
    held = count("owner", "owners").join(count("repository", "repositories"), "value")
    live = F.least("owners", "repositories") <= few
    spans = (each.join(looked_up(save(held)), "value").where(live | (F.col("at.kind") < len(KINDS) - 1))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 "at.start", "at.kind", "at.end", "value", "owners", "repositories", live.alias("live")))).alias("spans")))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return rows.join(spans, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kind, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with the value of every live secret replaced by ``mask``; rows and other columns stay.

    Copied examples stay readable. Null texts stay null.
    """
    rows, key = keyed(docs)
    extra = free_name(rows, "live_values")
    found = find_secrets(rows.withColumn("doc_id", F.col(key))).select(
        F.col("doc_id").alias(key), F.transform(F.filter("spans", lambda s: s["live"]), lambda s: s["value"]).alias(extra))
    live = save(found.where(F.size(extra) > 0))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, values: pd.Series) -> pd.Series:
        out = []
        for text, known in zip(texts, values):
            if text is not None and known is not None:
                known, end = set(known), len(text) + 1
                for _, _, stop, value in sorted(candidates(text), key=lambda c: (c[2], len(c[3])), reverse=True):
                    if stop <= end and digest(value) in known:
                        end = stop - len(value)
                        text = text[:end] + mask + text[stop:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return rows.join(looked_up(live), key, "left").withColumn("text", masked("text", extra)).select(docs.columns)
