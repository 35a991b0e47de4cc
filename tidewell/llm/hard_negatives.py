"""Hard negatives: vectors of other labels that score nearly as high as a positive.

Scores are inner products. Each vector is cut into segments, of which the mean
and the deviation from it are kept. Two segments' product lies within the
product of their deviations around that of their means, which bounds the score
of two vectors. Pairs whose bounds miss what is sought are left out; the others
are bounded again with finer segments, and what then remains is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.storage import stored

# Vectors are compared in cells of about so many anchors and so many candidates, a strip of candidates at a time.
ANCHORS, CANDIDATES, STRIP = 1024, 16_384, 2048
SEGMENTS = (1, 4, 16)


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every segment the mean and the deviation, both times the root of the segment's length."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(cuts)
    means = np.add.reduceat(vectors, cuts[:-1], 1) / lengths
    rest = vectors - np.repeat(means, lengths, 1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest * rest, cuts[:-1], 1))


def bounds(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of every vector of one summary with every one of the other."""
    middle, spread = one[0] @ other[0].T, one[1] @ other[1].T
    slack = spread + 1e-9 * (np.abs(middle) + spread)
    return middle - slack, middle + slack


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors; they must fit 64 bits."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * one.shape[1]
    if largest < 2.0**53:
        return (one.astype(float) @ other.astype(float).T).astype(np.int64)
    return one @ other.T


def best_in_windows(anchors: np.ndarray, candidates: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
                    wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every anchor and score window, the first `wanted` allowed candidates by score, then by place.

    `low` and `high` hold a row per anchor and a column per window. Returns
    anchor, window, candidate and score of each find.
    """
    found = [np.zeros(0, np.int64)] * 4
    need = low.copy()
    coarse = [summary(anchors.astype(float), s) for s in SEGMENTS]
    for begin in range(0, len(candidates), STRIP):
        strip = candidates[begin:begin + STRIP]
        rows, columns = np.arange(len(anchors)), np.arange(len(strip))
        open_pairs = allowed[:, begin:begin + STRIP].copy()
        for level, segments in zip(coarse, SEGMENTS):
            least, most = bounds((level[0][rows], level[1][rows]), summary(strip[columns].astype(float), segments))
            within = np.zeros(least.shape, bool)
            for k in range(low.shape[1]):
                within |= (most >= need[rows, k, None]) & (least <= high[rows, k, None])
            open_pairs &= within
            some, others = open_pairs.any(1), open_pairs.any(0)
            rows, columns, open_pairs = rows[some], columns[others], open_pairs[some][:, others]
            if not len(rows):
                break
        if not len(rows):
            continue
        scores = products(anchors[rows], strip[columns])
        for k in range(low.shape[1]):
            row, column = np.nonzero(open_pairs & (scores >= need[rows, k, None]) & (scores <= high[rows, k, None]))
            fresh = rows[row], np.full(len(row), k), begin + columns[column], scores[row, column]
            found = [np.concatenate(x) for x in zip(found, fresh)]
        order = np.lexsort((found[2], -found[3], found[1], found[0]))
        found = [x[order] for x in found]
        group = found[0] * low.shape[1] + found[1]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        last = rank == wanted - 1
        need[found[0][last], found[1][last]] = found[3][last]
        found = [x[rank < wanted] for x in found]
    return tuple(found)


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _cells(anchors: DataFrame, candidates: DataFrame, n_anchors: int, n_candidates: int, same_label: bool, wanted: int) -> DataFrame:
    """The best finds of every anchor and window in each cell of anchors and candidates."""
    blocks, groups = -(-n_anchors // ANCHORS), -(-n_candidates // CANDIDATES)

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 4
        if left.num_rows and right.num_rows:
            ids, first = np.unique(right["vec_id"].to_numpy(), return_index=True)
            right = right.take(pa.array(first))
            own = left["vec_id"].to_numpy()
            allowed = (left["label"].to_numpy()[:, None] == right["label"].to_numpy()) == same_label
            allowed &= own[:, None] != ids
            low, high = _matrix(left["low"]), _matrix(left["high"])
            row, window, column, score = best_in_windows(_matrix(left["vector"]), _matrix(right["vector"]), allowed, low, high, wanted)
            out = [own[row], window, ids[column], score]
        return pa.table([pa.array(x, pa.int64()) for x in out], ["anchor_id", "window", "other_id", "score"])

    def dealt(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(max(1, n)))

    # Every block of anchors meets every group of candidates, each pair in a task of its own.
    left = anchors.withColumns({"block": dealt("vec_id", blocks), "group": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, groups - 1)).cast("long")))})
    right = candidates.withColumns({"group": dealt("vec_id", groups), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, blocks - 1)).cast("long")))})
    keys = ["width", "block", "group"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compared, "anchor_id long, window long, other_id long, score long")


def _first(finds: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id")
    return finds.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives.

    `vectors` needs `vec_id`, `embedding` (numbers) and `label`; `is_anchor` is a
    condition on them. A number x counts as floor(scale * x), and a score is an
    inner product, which must fit 64 bits. An anchor's positives are the
    `positives` best other rows of its label. A positive's negatives are the
    `negatives` best rows of other labels that score at least `least_percent`
    percent of its score and at most as much. Of equal scores the smaller
    vec_id comes first.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`,
    `positive_score` and `negative_score`. Rows without a vec_id or label, and
    vectors that are null or empty or hold null or a non-finite number, take no
    part; vectors of different lengths are not compared; rows that repeat a
    vec_id count once. An empty table gives an empty result.
    """
    usable = ("vec_id is not null and label is not null and size(vector) > 0 and "
              "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                 F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                  .where(usable).withColumns({"vector": F.transform("vector", lambda x: F.floor(x * scale).cast("long")), "width": F.size("vector")}), "vectors")
    counts = rows.agg(F.count("*").alias("all"), F.count_if("is_anchor").alias("anchors")).first()
    # New columns, as anchors and candidates come from one table.
    candidates = rows.select([F.col(c).alias(c) for c in ("vec_id", "label", "vector", "width")])
    anchors = rows.where("is_anchor").drop("is_anchor").dropDuplicates(["vec_id"])

    whole = anchors.withColumns({"low": F.array(F.lit(-2**63)), "high": F.array(F.lit(2**63 - 1))})
    near = stored(_first(_cells(whole, candidates, counts["anchors"], counts["all"], True, positives), positives)
                  .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("other_id").alias("positive_id"), "score"))).alias("near")), "positives")
    # All windows of an anchor are searched at once; those that it lacks are empty.
    score = [F.get(F.col("near.score"), i) for i in range(positives)]
    limited = anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector", "width", F.array(*[F.coalesce(F.ceil(s.cast("decimal(20,0)") * least_percent / 100).cast("long"), F.lit(2**63 - 1)) for s in score]).alias("low"),
        F.array(*[F.coalesce(s, F.lit(-2**63)) for s in score]).alias("high"))
    hard = _first(_cells(limited, candidates, counts["anchors"], counts["all"], False, negatives), negatives)
    return (hard.join(near, "anchor_id").withColumn("positive", F.get("near", F.col("window").cast("int")))
            .select("anchor_id", "positive.positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score")))
