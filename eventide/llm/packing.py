"""Packing by power-of-two decomposition: every training sequence holds one document's tokens only."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern and the special string that belong to the byte_bpe_50k vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class Encoder:
    """Token ids of the byte_bpe_50k vocabulary in ``folder``.

    tiktoken gives the same ids as the tokenizers library several times faster;
    texts with the special string, which it has no rule for, go to tokenizers.
    """

    def __init__(self, folder: str):
        import tiktoken

        self.file = os.path.join(folder, "byte_bpe_50k.json")
        self.whole = None
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if SPECIAL not in text:
            return self.fast.encode_ordinary(text)
        if self.whole is None:
            from tokenizers import Tokenizer

            self.whole = Tokenizer.from_file(self.file)
        return self.whole.encode(text, add_special_tokens=False).ids


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two up to ``longest``, the largest first."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_dir: str, longest: int = 1024, end: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset, bucket.

    Each document's ids, with ``end`` after them, are cut into pieces whose lengths
    are powers of two, at most ``longest`` (itself one). A piece is a sequence of its
    own, so nothing is padded and no sequence crosses documents; train on batches
    from one ``bucket`` (the length's exponent) at a time. ``ids`` holds little-endian
    unsigned 32-bit ids. A null or empty text is the end id alone; a repeated row is
    packed again; other columns are ignored.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                ids = np.array([*encoder.ids(text or ""), end], "<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc, start, length, ids[start:start + length].tobytes(), len(ids)))
                    start += length
            yield pd.DataFrame(rows, columns=["doc", "start", "length", "ids", "doc_tokens"])

    # Ids travel as text: pandas has no plain integer type with nulls.
    kind = docs.schema["doc_id"].dataType
    named = docs.select(F.col("doc_id").cast("string").alias("doc"), "text")
    pieces = named.mapInPandas(cut, "doc string, start long, length long, ids binary, doc_tokens long")
    return pieces.select(
        F.col("doc").cast(kind).alias("doc_id"), "start", "length", "ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"))
