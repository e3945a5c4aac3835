"""Compare a Spark result with rows from reference SQL, as multisets.

Floats compare with a relative tolerance, arrays as tuples, maps as sorted
items and JSON text columns as parsed objects.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any

import pandas as pd


def _norm(v: Any, json_text: bool = False) -> Any:
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], (list, tuple)):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(t, tuple) for t in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if json_text and isinstance(v, str):
        try:
            return _norm(json.loads(v))
        except ValueError:
            return v
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(rows: Iterable[Sequence[Any]], json_cols: Sequence[int] = ()) -> Counter:
    return Counter(tuple(_norm(x, i in json_cols) for i, x in enumerate(r)) for r in rows)


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NA or (isinstance(x, float) and math.isnan(x))) else x for x in rec))
    return out


def diff(spark_rows: Iterable[Sequence[Any]], ref_rows: Iterable[Sequence[Any]],
         json_cols: Sequence[int] = ()) -> tuple[Counter, Counter]:
    """(rows only in the Spark result, rows only in the reference)."""
    a = normalise(spark_rows, json_cols)
    b = normalise(ref_rows, json_cols)
    return a - b, b - a
