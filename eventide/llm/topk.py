"""Exact search for the vectors with the largest inner products, by ball trees.

Vectors and queries are dealt into blocks of bounded size. Each pair of blocks
is searched on its own: the vectors form a ball tree, and a node is skipped for
all queries whose k-th best score so far exceeds what any vector in the ball
could reach. Every query first searches the block of vectors that it belongs to;
the k-th score found there is handed to the search of all other blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.columns import saved
from eventide.sources.tables import read_table

SCALE = 256
BLOCK_ROWS = 20_000
LEAF_ROWS = 256
_NOTHING = -np.inf
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Ball:
    """A node: the rows in it, the ball around them and, unless it is a leaf, two halves."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None


def ball_tree(vectors: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Ball:
    """Halve ``rows`` at the median of the widest dimension until leaves are small."""
    inside = vectors[rows]
    centre = inside.mean(axis=0)
    radius = float(np.sqrt(((inside - centre) ** 2).sum(axis=1).max()))
    if len(rows) <= leaf_rows:
        return Ball(rows, centre, radius, None)
    widest = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
    half = len(rows) // 2
    order = rows[np.argpartition(inside[:, widest], half)]
    return Ball(rows, centre, radius, (ball_tree(vectors, order[:half], leaf_rows),
                                       ball_tree(vectors, order[half:], leaf_rows)))


class Search:
    """The k best (score, id) of many queries, improved node by node.

    ``floor`` holds scores that k vectors elsewhere are known to reach.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int, floor: np.ndarray) -> None:
        self.vectors, self.ids, self.queries, self.query_ids = vectors, ids, queries, query_ids
        self.norms = np.sqrt((queries ** 2).sum(axis=1))
        self.floor = floor.copy()
        self.score = np.full((len(queries), k), _NOTHING)
        self.id = np.full((len(queries), k), _NO_ID)

    def bound(self, node: Ball, which: np.ndarray) -> np.ndarray:
        """The most that a vector in the ball can score, rounded up beyond floating-point error."""
        most = self.queries[which] @ node.centre + self.norms[which] * node.radius
        return most + 1e-9 * np.abs(most) + 1e-3

    def visit(self, node: Ball, which: np.ndarray) -> None:
        """Search ``node`` for the queries ``which``, each taking the more promising half first."""
        which = which[self.bound(node, which) >= self.floor[which]]
        if not len(which):
            return
        if node.halves is None:
            self.score_rows(node.rows, which)
            return
        left, right = node.halves
        first = self.bound(left, which) >= self.bound(right, which)
        self.visit(left, which[first])
        self.visit(right, which[~first])
        self.visit(right, which[first])
        self.visit(left, which[~first])

    def score_rows(self, rows: np.ndarray, which: np.ndarray) -> None:
        scores = self.queries[which] @ self.vectors[rows].T
        scores[self.query_ids[which][:, None] == self.ids[rows][None, :]] = _NOTHING
        better = scores.max(axis=1) >= self.floor[which]
        which, scores = which[better], scores[better]
        score = np.concatenate([self.score[which], scores], axis=1)
        ids = np.concatenate([self.id[which], np.broadcast_to(self.ids[rows], scores.shape)], axis=1)
        best = np.lexsort((ids, -score), axis=1)[:, :self.score.shape[1]]
        self.score[which] = np.take_along_axis(score, best, axis=1)
        self.id[which] = np.take_along_axis(ids, best, axis=1)
        self.floor[which] = np.maximum(self.floor[which], self.score[which, -1])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _searcher(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if not len(vectors) or not len(queries):
            return found
        width = max(vectors["v"].map(len).max(), queries["q"].map(len).max())
        run = Search(_matrix(vectors["v"], width), vectors["vec_id"].to_numpy(), _matrix(queries["q"], width),
                     queries["query_id"].to_numpy(), k, queries["floor"].to_numpy(float))
        run.visit(ball_tree(run.vectors, np.arange(len(vectors))), np.arange(len(queries)))
        query, place = np.nonzero(run.score > _NOTHING)
        return pd.DataFrame({"query_id": run.query_ids[query], "vec_id": run.id[query, place],
                             "score": run.score[query, place].astype(np.int64)})
    return search


def _blocks_searched(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Both sides have vblock and qblock; each pair of blocks is one task."""
    keys = ("vblock", "qblock")
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        _searcher(k), "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
          scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of every row for which ``is_query`` holds.

    Components are turned into floor(scale * x); the score is the integer inner
    product. A row is no partner of its own id. Equal scores rank by vec_id.
    Rows with a null id, and vectors that are null or hold null or non-finite
    components, take no part; missing trailing components count as zero.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).filter(finite).select(
        F.col(vec_id).alias("vec_id"), is_query.alias("asks"),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("v")))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_v, n_q = (-(-n // block_rows) or 1 for n in counts)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_v)).cast("int")
    asking = rows.filter("asks").select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("q"), block.alias("home"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_q)).cast("int").alias("in_qblock"))
    dealt = rows.select("vec_id", "v", block.alias("vblock"),
                        F.explode(F.sequence(F.lit(0), F.lit(n_q - 1))).alias("qblock"))
    home = saved(_blocks_searched(dealt, asking.select(
        "query_id", "q", F.col("in_qblock").alias("qblock"), F.col("home").alias("vblock"), F.lit(float("-inf")).alias("floor")), k))
    floors = home.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    away = (asking.join(floors, "query_id", "left")
            .withColumn("vblock", F.explode(F.sequence(F.lit(0), F.lit(n_v - 1)))).filter("vblock != home")
            .select("query_id", "q", F.col("in_qblock").alias("qblock"), "vblock", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.union(_blocks_searched(dealt, away, k)).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners among all ``embeddings`` of every row whose id is divisible by 50."""
    return top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
