"""Approximate nearest neighbours by counting collisions on sorted random projections."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
HALF_WIDTH = 1.4        # of a window, in radii: a vector at the radius collides with chance 0.84
COLLISIONS = 0.7        # share of the projections on which a candidate has to collide
FIRST_RADIUS, GROWTH = 0.2, 1.25
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2_048


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite part, and not all zero."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one for each id: of several, the first in order of their components."""
    ids = table["id"].to_numpy()
    vectors = pc.list_flatten(table["vector"]).to_numpy().astype(np.float64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
    ids, vectors = ids[order], vectors[order]
    first = np.r_[True, np.diff(ids) != 0] if len(ids) else np.zeros(0, bool)
    return ids[first], vectors[first]


def _search_block(queries: pa.Table, vectors: pa.Table, nearest: int) -> pa.Table:
    """Each query's nearest vectors of one block.

    A query's answer is that of the least radius within which enough candidates lie.  A larger radius
    only adds candidates, so the search may begin anywhere; it does where the query before ended.
    """
    found: list[tuple] = []
    if queries.num_rows and vectors.num_rows:
        (query_ids, asked), (ids, given) = _matrix(queries), _matrix(vectors)
        lengths, asked_lengths = (np.sqrt((m * m).sum(axis=1)) for m in (given, asked))
        axes = np.random.default_rng(3).standard_normal((PROJECTIONS, given.shape[1]))
        lines = axes @ (given / lengths[:, None]).T
        order = np.argsort(lines, axis=1, kind="stable")
        lines = np.take_along_axis(lines, order, axis=1)
        # Each vector's place on every line.  The smallest type that holds it is the fastest to compare.
        places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(places, order, np.arange(len(ids), dtype=places.dtype)[None], axis=1)
        centres = axes @ (asked / asked_lengths[:, None]).T
        radii = [FIRST_RADIUS]
        while radii[-1] <= 2:
            radii.append(radii[-1] * GROWTH)
        widths = [HALF_WIDTH * radius for radius in radii[:-1]] + [np.inf]
        low, high = (np.array([[np.searchsorted(line, c + side * width) for line, c in zip(lines, centres)] for width in widths],
                              places.dtype) for side in (-1, 1))

        def search(q: int, step: int, scores: np.ndarray) -> tuple[np.ndarray, bool]:
            """The nearest candidates at a radius, and whether they are enough.  ``scores`` keeps what is known."""
            inside = (places >= low[step, :, q, None]) & (places < high[step, :, q, None])
            counts = inside.view(np.uint8).sum(axis=0, dtype=np.uint8)
            rows = np.flatnonzero((counts >= COLLISIONS * PROJECTIONS) & (ids != query_ids[q]))
            new = rows[np.isnan(scores[rows])]
            # Not the usual order of a product, so that equal vectors get equal scores.
            products = given.take(new, axis=0)
            products *= asked[q]
            scores[new] = products.sum(axis=1) / (lengths[new] * asked_lengths[q])
            if len(rows) > nearest:     # Only the best and their equals need to be sorted.
                rows = rows[~(-scores[rows] > np.partition(-scores[rows], nearest - 1)[nearest - 1])]
            top = rows[np.lexsort((ids[rows], -scores[rows]))[:nearest]]
            return top, step == len(radii) - 1 or len(top) == nearest and 2 - 2 * scores[top[-1]] <= radii[step] * radii[step]

        step = 0
        for q, query_id in enumerate(query_ids):
            scores = np.full(len(ids), np.nan)
            top, enough = search(q, step, scores)
            while enough and step:
                fewer, still_enough = search(q, step - 1, scores)
                if not still_enough:
                    break
                top, step = fewer, step - 1
            while not enough:
                step += 1
                top, enough = search(q, step, scores)
            found += [(query_id, ids[i], scores[i]) for i in top]
    columns = list(zip(*found)) if found else [()] * 3
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id",
                    embedding: str = "embedding", nearest: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest other vectors.

    The score is the cosine of the original vectors in double precision; ties go to the smaller
    id.  A query gets fewer rows if there are fewer vectors.  Ids that are null and vectors that
    are null, all zero or not finite take no part, and only vectors of equal length are compared.
    Of several vectors with one id, the one whose components come first in order counts.

    Vectors and queries meet in blocks of bounded size.  In each block the vectors are sorted
    along random lines, and windows around a query widen until enough vectors that fall into
    most of them lie within the radius searched.
    """
    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        usable = df.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{embedding}`").alias("vector"))
        usable = usable.where(F.col("id").isNotNull() & _usable(F.col("vector")))
        return usable, 1 + usable.count() // size

    (given, n_given), (asked, n_asked) = blocks(vectors, BLOCK_VECTORS), blocks(queries, BLOCK_QUERIES)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    length = F.size("vector").alias("length")
    given = given.select("id", "vector", length, own(n_given).alias("block"), every(n_asked).alias("part"))
    asked = asked.select("id", "vector", length, own(n_asked).alias("part"), every(n_given).alias("block"))
    key = ("length", "block", "part")
    found = asked.groupBy(*key).cogroup(given.groupBy(*key)).applyInArrow(
        lambda q, v: _search_block(q, v, nearest), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
