"""Exact top-k search by inner product: vectors by falling length, rotated partial sums, Cauchy-Schwarz bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

#: Rows that meet in one task, a block of queries with a block of vectors, and queries that it answers at a time.
QUERIES_IN_BLOCK, VECTORS_IN_BLOCK, QUERIES_AT_ONCE = 65_536, 8192, 1024
#: Vectors of a block whose scores are bounded together, and the share of squared length that partial sums cover.
CHUNK = 512
LEADING_SHARE = 0.6


def integer_vector(vector: Column | str, scale: int = 64) -> Column:
    """floor(scale * x) of each component as array<long>; NULL if the vector or a component is NULL or not finite.

    Components beyond the range of a long become its nearest end.
    """
    column = F.col(vector) if isinstance(vector, str) else vector
    doubles = column.cast("array<double>")
    usable = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * scale)))


def _matrix(column: pa.ChunkedArray, width: int, kind: type = float) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), kind)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def principal_axes(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Rotation to the axes of the largest inner products, and how many axes hold the leading share of squared length.

    Tasks add up width x width matrices; only their sums reach the driver.
    """

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(pa.chunked_array([batch.column(0)]), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(squares, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(width * width)
    for cell, value in cells.collect():
        gram[cell] = value
    _, values, axes = np.linalg.svd(gram.reshape(width, width))
    covered = np.cumsum(values) / max(values.sum(), 1e-300)
    return axes.T, min(width, int(np.searchsorted(covered, LEADING_SHARE)) + 1)


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as longs; those beyond the range of a long become its nearest end.

    Floating point is exact while no sum can pass 2^53. Else the products are summed as longs, whose overflows cancel out
    wherever the result fits.
    """
    as_floats = queries.astype(float), vectors.astype(float)
    near = as_floats[0] @ as_floats[1].T
    largest = np.linalg.norm(as_floats[0], axis=1).max(initial=0) * np.linalg.norm(as_floats[1], axis=1).max(initial=0)
    if largest < 2 ** 53:
        return near.astype(np.int64)
    ends = np.iinfo(np.int64)
    return np.where(near >= 2.0 ** 63, ends.max, np.where(near < -2.0 ** 63, ends.min, queries @ vectors.T))


def _best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                   rotation: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of each query's ``k`` best vectors of a block, its own id left out."""
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.lexsort((ids, -lengths))
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    rotated, turned = vectors.astype(float) @ rotation, queries.astype(float) @ rotation
    rest, query_rest = np.linalg.norm(rotated[:, leading:], axis=1), np.linalg.norm(turned[:, leading:], axis=1)
    query_lengths = np.linalg.norm(queries.astype(float), axis=1)
    needed = np.full(len(queries), -np.inf)  # each query's k-th best score so far, less a margin for rounding
    rows, near, scores = np.empty(0, int), np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(ids), CHUNK):
        part = slice(start, start + CHUNK)
        active = np.flatnonzero(query_lengths * lengths[start] >= needed)
        if not len(active):
            break  # no later vector is longer
        bound = turned[active, :leading] @ rotated[part, :leading].T + np.outer(query_rest[active], rest[part])
        left = start + np.flatnonzero((bound >= needed[active, None]).any(axis=0))
        score = _exact_products(queries[active], vectors[left])
        row, column = np.nonzero((score >= needed[active, None]) & (query_ids[active, None] != ids[left]))
        rows, near = np.concatenate([rows, active[row]]), np.concatenate([near, ids[left[column]]])
        scores = np.concatenate([scores, score[row, column]])
        order = np.lexsort((near, ~scores, rows))  # ~ turns the order of longs around without overflow
        rows, near, scores = rows[order], near[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == k - 1
        # A margin for the rounding of bounds, which grows with the lengths and not with the score.
        kth = rows[last]
        needed[kth] = scores[last] - 1e-6 - 1e-9 * query_lengths[kth] * lengths[0]
        rows, near, scores = rows[place < k], near[place < k], scores[place < k]
    return rows, near, scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors but the one of its own id.

    Both tables have id (long) and vector (array<long>). Returns query_id, rank from 1, vec_id and score (long); equal
    scores go to the smaller id, and a query has fewer rows if there are fewer vectors. NULL vectors take no part;
    shorter vectors count as filled up with zeros; repeated vectors count each and a repeated query once; empty tables
    give an empty result.

    Vectors and queries are dealt into blocks of bounded size by hashed id, and each block of queries meets each block
    of vectors in a task of its own. There the vectors are passed by falling length. A vector's score is bounded by
    the partial sum over the leading rotated axes plus the product of the residual lengths; only vectors whose bound
    reaches some query's k-th best score are multiplied out, in whole numbers. Scores beyond the range of a long count as
    its nearest end.
    """
    vectors = stored(vectors.filter(F.col("vector").isNotNull()).select("id", "vector"), "search")
    queries = stored(queries.filter(F.col("vector").isNotNull()).select("id", "vector").dropDuplicates(["id"]), "search")
    count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    asked, query_width = queries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(1, width, query_width)
    rotation, leading = principal_axes(vectors, width)
    query_blocks, vector_blocks = -(-asked // QUERIES_IN_BLOCK) or 1, -(-count // VECTORS_IN_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def search(asking: pa.Table, among: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})]
        if len(among):
            vectors, ids = _matrix(among["vector"], width, np.int64), among["id"].to_numpy()
            for start in range(0, len(asking), QUERIES_AT_ONCE):
                part = asking.slice(start, QUERIES_AT_ONCE)
                query_ids = part["id"].to_numpy()
                rows, near, scores = _best_in_block(_matrix(part["vector"], width, np.int64), query_ids, vectors, ids, k, rotation, leading)
                found.append(pa.table({"query_id": query_ids[rows], "vec_id": near, "score": scores}))
        return pa.concat_tables(found)

    pairs = dealt(queries, "q", query_blocks, "v", vector_blocks).groupBy("q", "v").cogroup(
        dealt(vectors, "v", vector_blocks, "q", query_blocks).groupBy("q", "v"))
    best = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
