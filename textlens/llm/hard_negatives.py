"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Both searches, for an anchor's positives and for the negatives just below each of
them, are threshold joins of the anchors with all rows. A row's components count
only up to where the rest of its norm could still lift it over the threshold; the
scores accumulated so far are pruned by the norms that remain. The threshold starts
high and falls until every window of scores holds enough rows or is exhausted.

Anchors are shipped to the tasks in slices of bounded size and meet the rows there,
so rows are never shuffled; a task returns its best rows of each window only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.small_tables import broadcast_if_small
from textlens.session import materialize

SLICE_BYTES = 32 << 20
"""Anchors shipped to the tasks at a time, about."""
TABLE_CELLS = 2 << 20
"""Scores of anchors and rows held at a time, about."""
STEPS = 8
"""The threshold falls in steps of this part of the highest possible score."""
DIMENSIONS_AT_ONCE = 8
EXACT_FLOAT = 2**53


@dataclass
class Vectors:
    """Whole-numbered vectors with the norm that is left from every eighth component on."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> Vectors:
        squares = np.add.reduceat(values.astype(float) ** 2, np.arange(0, values.shape[1], DIMENSIONS_AT_ONCE), axis=1)
        left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
        # A little more than the norm, so that rounding never hides a row.
        return cls(ids, labels, values, np.sqrt(np.pad(left, ((0, 0), (0, 1)))) * (1 + 1e-9))

    def part(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], self.rest[rows])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of one matrix, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    # Products of such numbers are summed exactly as floats, which is much faster.
    limit = float(np.abs(out.astype(float)).max(initial=0)) ** 2 * max(width, 1)
    return out.astype(float) if limit < EXACT_FLOAT else out


def fill_windows(
    anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, *, same_label: bool, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """`(anchor, window, row, score)` of the best rows of each window, at most `count`, as indices.

    `low` and `high` are score limits by anchor and window, NaN where an anchor has
    fewer windows. Ties go to the smaller row id.
    """
    reach = anchors.rest[:, 0] * rows.rest[:, 0].max()
    top = np.minimum(np.nanmax(high, axis=1), reach)
    bottom = np.maximum(np.nanmin(low, axis=1), -reach)
    level = top.copy()
    scores = np.zeros((len(anchors.ids), len(rows.ids)), anchors.values.dtype)
    wanted = (anchors.labels[:, None] == rows.labels) == same_label
    wanted &= anchors.ids[:, None] != rows.ids
    done = np.zeros(len(rows.ids), np.int64)
    filled = np.zeros(low.shape, np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    blocks = anchors.rest.shape[1] - 1
    active = np.flatnonzero(top >= bottom)
    while len(active):
        level[active] = np.maximum(bottom[active], level[active] - reach[active] / STEPS)
        norms = anchors.rest[active, 0]
        least = np.divide(level[active], norms, out=np.zeros(len(active)), where=norms > 0).min()
        for k in range(blocks):
            grown = np.flatnonzero((done == k) & (rows.rest[:, k] >= least))
            cut = slice(k * DIMENSIONS_AT_ONCE, (k + 1) * DIMENSIONS_AT_ONCE)
            if len(grown):
                scores[np.ix_(active, grown)] += anchors.values[active, cut] @ rows.values[grown, cut].T
                done[grown] += 1
        bound = scores[active] + anchors.rest[active][:, done] * rows.rest[np.arange(len(done)), done]
        a, y = np.nonzero(wanted[active] & (bound >= level[active, None]))
        a = active[a]
        score = scores[a, y].copy()
        for k in range(int(done.min(initial=blocks)), blocks):  # what the bound let through is scored to the end
            cut = slice(k * DIMENSIONS_AT_ONCE, (k + 1) * DIMENSIONS_AT_ONCE)
            open_ = np.flatnonzero(done[y] <= k)
            score[open_] += np.einsum("ij,ij->i", anchors.values[a[open_], cut], rows.values[y[open_], cut])
        sure = score >= level[a]
        a, y, score = a[sure], y[sure], score[sure]
        wanted[a, y] = False
        found.append((a, y, score))
        for w in range(low.shape[1]):
            inside = (score >= low[a, w]) & (score <= high[a, w])
            filled[:, w] += np.bincount(a[inside], minlength=len(filled))
        full = ((filled >= count) | np.isnan(low) | (low >= level[:, None])).all(axis=1)
        active = active[~full[active] & (level[active] > bottom[active])]
    none = np.zeros(0, np.int64)
    a, y, score = (np.concatenate(c) for c in zip(*found)) if found else (none, none, none)
    order = np.lexsort((rows.ids[y], -score, a))
    a, y, score = a[order], y[order], score[order]
    out = []
    for w in range(low.shape[1]):
        inside = np.flatnonzero((score >= low[a, w]) & (score <= high[a, w]))
        rank = np.arange(len(inside)) - np.searchsorted(a[inside], a[inside])
        best = inside[rank < count]
        out.append((a[best], np.full(len(best), w), y[best], score[best]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _search(rows: DataFrame, anchors: DataFrame, width: int, limits, *, same_label: bool, count: int) -> DataFrame:
    """`(anchor_id, window, row_id, score, rank)`: the best `count` rows of every window of every anchor.

    `limits` turns a slice of the anchors into the lowest and highest score by window.
    """
    spark = rows.sparkSession
    row_bytes = 8 * (width + 16)
    slices = -(-anchors.count() * row_bytes // SLICE_BYTES)
    parts = []
    for k in range(slices):
        table = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(slices)) == k).toArrow()
        if not len(table):
            continue
        queries = Vectors.of(table["anchor_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], width))
        shipped = spark.sparkContext.broadcast((queries, *limits(table)))

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            queries, low, high = shipped.value
            low = low.copy()
            names = ["anchor_id", "window", "row_id", "score"]
            for batch in batches:
                ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
                block = Vectors.of(ids, labels, _matrix(batch.column("vector"), width))
                step = max(1, TABLE_CELLS // max(len(ids), 1))
                for first in range(0, len(queries.ids) if len(ids) else 0, step):
                    some = slice(first, first + step)
                    a, w, y, score = fill_windows(
                        queries.part(some), block, low[some], high[some], same_label=same_label, count=count
                    )
                    # A full window needs no lower scores from the batches still to come.
                    last = np.flatnonzero(np.bincount(a * low.shape[1] + w, minlength=low[some].size) == count)
                    worst = np.full(low[some].size, np.inf)
                    np.minimum.at(worst, a * low.shape[1] + w, score)
                    low[some].reshape(-1)[last] = worst[last]
                    columns = (queries.ids[some][a], w, block.ids[y], score.astype(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        parts.append(materialize(rows.mapInArrow(search, "anchor_id long, window long, row_id long, score long")))
        shipped.unpersist()
    if not parts:
        return spark.createDataFrame([], "anchor_id long, window long, row_id long, score long, rank int")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """`(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)` for the rows marked `is_anchor`.

    `vectors` holds `vec_id`, `embedding` and `label`. Components are rounded down to
    whole numbers after multiplication by `scale`, and a score is the inner product of
    two such vectors, exact up to 63 bits. An anchor's positives are its best rows of
    the same label; negatives are the best rows of other labels that score between
    `least_percent` percent of the positive and the positive itself. Ties go to the
    smaller id. There may be fewer positives and negatives than asked for.

    Rows with a null id, label, vector or component, or one that isn't finite, take no
    part. Shorter vectors are filled up with zeros. Of rows with one id, one takes
    part. Other columns are ignored; an empty table gives an empty result.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), is_anchor.alias("_anchor"))
    repeated = materialize(rows.groupBy("vec_id").count().where("count > 1").select("vec_id"))
    repeated = broadcast_if_small(repeated)
    one_each = rows.join(repeated, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "vector", "_anchor")).alias("one"))
    rows = rows.join(repeated, "vec_id", "left_anti").union(one_each.select("vec_id", "one.*"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    anchors = materialize(rows.where("_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector"))
    rows = rows.drop("_anchor")

    def all_scores(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.full((len(table), 1), -np.inf), np.full((len(table), 1), np.inf)

    def below_positives(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.full((2, len(table), positives), np.nan)
        for k, scores in enumerate(table["scores"].to_pylist()):
            high[k, : len(scores)] = scores
            low[k, : len(scores)] = [-(-least_percent * s // 100) for s in scores]
        return low, high

    near = _search(rows, anchors, width, all_scores, same_label=True, count=positives)
    near = materialize(near.select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")
    ))
    lists = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("found"))
    lists = lists.select("anchor_id", F.col("found.positive_score").alias("scores"))
    hard = _search(rows, anchors.join(lists, "anchor_id"), width, below_positives, same_label=False, count=negatives)
    return hard.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
