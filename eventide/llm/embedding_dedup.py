"""Near-duplicate embeddings by cosine, found with a subspace pigeonhole join.

For unit vectors a cosine bound is a squared-distance budget. The vectors are
rotated and their coordinates dealt to blocks; each block gets a share of the
budget. Two vectors within the whole budget are within its share in at least one
block, so range joins over single blocks miss no pair. Candidates are checked
with the exact cosine where they are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import hashed_sample, looked_up, save
from eventide.llm.components import connected, local_components

SAMPLE = 20_000  # vectors the rotation is fitted on, or all if fewer
STRIP = 4096  # vectors in a strip beyond which it is cut into parts
PAIRS = 65_536  # candidate pairs checked at once
LINKS = "rep long, root long, linked long"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows as unit vectors in double precision, shorter ones padded with zeros.

    Scaled by the largest component first, so tiny or huge vectors keep their direction.
    """
    x = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        x[i, :len(v)] = v
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Blocks:
    """A rotation, the columns of each block after it, and each block's distance budget."""

    rotation: np.ndarray
    columns: list[np.ndarray]
    budgets: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, cosine: float, blocks: int) -> Blocks:
        """Principal axes dealt in turn, so that the blocks vary about equally; budgets follow their variance."""
        values, axes = np.linalg.eigh(np.cov(sample, rowvar=False).reshape(sample.shape[1], -1))
        order = np.argsort(values)[::-1]
        columns = [order[b::blocks] for b in range(min(blocks, len(order)))]
        share = np.array([values[c].clip(0).sum() for c in columns]) + 1e-9
        # The margin covers rounding; the exact check decides.
        return Blocks(axes, columns, (2 - 2 * cosine) * share / share.sum() + 1e-9)


def linked_pairs(x: np.ndarray, home: np.ndarray, part: np.ndarray, ask: tuple[int, int], block: int,
                 fit: Blocks, cosine: float, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of linked vectors that this cell is to report; each pair falls to one cell overall.

    It counts in the first block whose budget it meets, in the strip where at
    least one of the two is at home, and in the cell of the parts the two are in.
    """
    turned = x @ fit.rotation
    for at in range(0, len(x), rows):
        fresh = None
        for b in range(block, -1, -1):
            own = turned[:, fit.columns[b]]
            norm = (own * own).sum(axis=1)
            near = norm[at:at + rows, None] + norm[None, at:] - 2 * own[at:at + rows] @ own[at:].T <= fit.budgets[b]
            fresh = near if fresh is None else fresh & ~near
            if not fresh.any():
                break
        i, j = np.nonzero(fresh)
        i, j = i[i < j] + at, j[i < j] + at
        fits = (home[i] | home[j]) & (np.minimum(part[i], part[j]) == ask[0]) & (np.maximum(part[i], part[j]) == ask[1])
        i, j = i[fits], j[fits]
        exact = np.concatenate([np.einsum("ij,ij->i", x[i[k:k + PAIRS]], x[j[k:k + PAIRS]]) >= cosine
                                for k in range(0, len(i), PAIRS)] or [np.zeros(0, bool)])
        yield i[exact], j[exact]


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, blocks: int = 4) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of equal, non-null label and equal length link at a cosine of at
    least ``cosine``. n_links counts the other rows linked directly, component_id
    is the smallest vec_id reachable and kept marks the row that has it. Vectors
    that are null, zero or hold null or non-finite components link with nothing.
    Repeated vectors are compared once and counted as often as they occur. Other
    columns are ignored; an empty table gives an empty result.
    """
    vector = F.col("embedding")
    good = usable(vector) & F.col("label").isNotNull()
    # Two hashes name a vector's class, so that rows find their class again without moving vectors.
    rows = vectors.select("vec_id", "label", vector, *(F.when(good, F.xxhash64(F.lit(k), vector)).alias(f"h{k}") for k in (1, 2)))
    key = ["label", "h1", "h2"]
    classes = save(rows.where("h1 IS NOT NULL").groupBy(key).agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    classes = classes.withColumn("width", F.size("embedding"))
    width = classes.agg(F.max("width")).first()[0]
    found = links(classes, width, cosine, blocks) if width else vectors.sparkSession.createDataFrame([], LINKS)

    roots = connected(found.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    sums = found.groupBy("rep").agg(F.sum("linked").alias("linked"))
    known = save(classes.select(*key, "rep", "copies").join(sums, "rep", "left").join(roots, "rep", "left").select(
        *key, "rep", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "rep").alias("root")))
    least = known.groupBy("root").agg(F.min("rep").alias("component_id"))
    known = known.join(least, "root").select(*key, "n_links", "component_id")
    return rows.select("vec_id", *key).join(known, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def links(classes: DataFrame, width: int, cosine: float, blocks: int) -> DataFrame:
    """(rep, root, linked): classes with links, a member of their component, and how many rows they link to.

    A class may have several rows, whose ``linked`` add up. Strips run along each
    block's widest axis and are two radii wide, so a pair within the radius is in
    one strip or in two neighbours; who lies within a radius of the next strip
    visits it. A strip with too many members is cut into parts that meet two by two.
    """
    sample = hashed_sample(classes.select("embedding"), F.col("embedding"), classes.count(), SAMPLE).toPandas()["embedding"]
    fit = Blocks.fit(unit(sample, width), cosine, blocks)
    widest, step = [c[0] for c in fit.columns], 2 * np.sqrt(fit.budgets)

    @F.pandas_udf("array<double>")
    def places(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((unit(vectors, width) @ fit.rotation)[:, widest] / step))

    place, strip = F.col("place"), F.floor("place")
    visits = F.when(place - strip >= 0.5 - 1e-6, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    placed = save(classes.select("label", "width", "rep", "copies", "embedding", places("embedding").alias("places")))
    members = (placed.select("*", F.posexplode("places").alias("block", "place"))
               .select("*", F.explode(visits).alias("over"))
               .withColumns({"strip": strip + F.col("over"), "home": F.col("over") == 0}).drop("places", "place", "over"))
    where = ["label", "width", "block", "strip"]
    crowded = save(members.groupBy(where).count().where(F.col("count") > STRIP)
                   .select(*where, F.ceil(F.col("count") / STRIP).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    cells = (members.join(looked_up(crowded), where, "left")
             .withColumn("part", F.pmod(F.xxhash64("rep"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        x, rep, copies = unit(cell["embedding"], width), cell["rep"].to_numpy(), cell["copies"].to_numpy()
        linked = np.zeros(len(x), np.int64)

        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for i, j in linked_pairs(x, cell["home"].to_numpy(), cell["part"].to_numpy(), (key[4], key[5]), key[2], fit, cosine):
                np.add.at(linked, i, copies[j])
                np.add.at(linked, j, copies[i])
                yield i, j

        root = local_components(len(x), pairs())
        some = linked > 0
        return pd.DataFrame({"rep": rep[some], "root": rep[root[some]], "linked": linked[some]})

    return save(cells.select(*where, "low", "high", "rep", "copies", "embedding", "home", "part")
                .groupBy(*where, "low", "high").applyInPandas(compare, LINKS))
