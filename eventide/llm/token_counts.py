"""Token counts of whole texts under a sentencepiece vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import by_bytes

BATCH = 1_000_000  # characters encoded in one call
LONG = 8_192  # characters beyond which a text is split
# A single space between two other characters. No piece of the vocabulary holds a space after
# another character, so no token spans it; a leading space is implied when a part is encoded.
SAFE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


def parts(text: str, longest: int = LONG) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``longest`` characters."""
    start = 0
    while len(text) - start > longest and (cut := SAFE.search(text, start + longest)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def token_counts(docs: DataFrame, model: str, max_tokens: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > ``max_tokens``).

    ``model`` is the path of a sentencepiece model whose pieces hold spaces only at
    their start, readable on every machine. Tokens never leave the tasks. A null or
    empty text has no bytes and no tokens; other columns are ignored.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_file=model)
        for texts in batches:
            owners, cut = [], []
            for i, text in enumerate(texts):
                for part in parts(text):
                    owners.append(i)
                    cut.append(part)
            lengths = [len(ids) for group in by_bytes(cut, BATCH) for ids in encoder.encode(group, num_threads=1)]
            yield pd.Series(np.bincount(owners, lengths, len(texts)).astype(np.int64))

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > max_tokens)
