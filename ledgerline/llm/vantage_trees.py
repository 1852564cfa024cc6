"""Approximate nearest neighbours: vantage-point trees per shard, pruned by a relaxed triangle inequality."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

#: Distinct vectors in a shard, on average.
ROWS_IN_SHARD = 8192
#: The regions of the shards are fitted on at most so many vectors, and on at least so many for each region.
SAMPLE_ROWS, SAMPLE_IN_REGION = 32_768, 64
#: Vectors that a search compares together instead of splitting them further.
ROWS_IN_LEAF = 256
#: Queries that a task answers in all, and those that it answers at a time.
QUERIES_IN_TASK, QUERIES_IN_BATCH = 65_536, 1024
#: Share of the triangle inequality's bound that is kept: 1 never misses a neighbour, less searches fewer branches.
KEPT_BOUND = 0.3


def usable_vector(vector: Column | str) -> Column:
    """The vector as array<double>; NULL if it is NULL or zero or has a NULL or non-finite component."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    finite = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite & F.exists(doubles, lambda x: x != 0), doubles)


def inner_product(left: str, right: str) -> Column:
    """Sum of the products of two vectors' components, in their order; missing components count as 0."""
    products = F.zip_with(left, right, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """List values as matrix rows, short ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length.

    Among these, the one nearest to a query (whose own last component is 0) has the largest inner product with it.
    """
    missing = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(missing)])


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


class Regions:
    """The upper levels of the tree: vantage points and radii that split space into 2 ** depth regions."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.centres, self.radii = depth, np.zeros((2 ** depth, sample.shape[1])), np.zeros(2 ** depth)
        parts = {1: sample}
        for node in range(1, 2 ** depth):
            points = parts.pop(node)
            if len(points):
                self.centres[node] = points[0]
                distances = _distances(points, points[0])
                order = np.argsort(distances, kind="stable")
                self.radii[node] = distances[order[len(order) // 2]]
                parts[2 * node], parts[2 * node + 1] = points[order[:len(order) // 2]], points[order[len(order) // 2:]]
            else:
                parts[2 * node] = parts[2 * node + 1] = points

    def home(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Each point's region; points exactly on a border are dealt to both sides by their ids."""
        node = np.ones(len(points), int)
        for level in range(self.depth):
            gap = _distances(points, self.centres[node]) - self.radii[node]
            node = 2 * node + np.where(gap == 0, ids >> level & 1, gap > 0)
        return node - 2 ** self.depth

    def within_reach(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of the point, region) for all regions that may hold a point within ``reach``."""
        row, node = np.arange(len(points)), np.ones(len(points), int)
        for _ in range(self.depth):
            gap = _distances(points[row], self.centres[node]) - self.radii[node]
            inner, outer = gap <= reach[row], gap >= -reach[row]
            row, node = np.concatenate([row[inner], row[outer]]), np.concatenate([2 * node[inner], 2 * node[outer] + 1])
        return row, node - 2 ** self.depth


def tree_order(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and radii that make the rows of a shard a balanced tree.

    A branch is a range of rows. Its first row is the vantage point, the nearer half of the others follows, then the
    farther half; the first row's radius lies between the two. Short ranges are leaves.
    """
    order, radii, open_ranges = np.arange(len(points)), np.zeros(len(points)), [(0, len(points))]
    while open_ranges:
        low, high = open_ranges.pop()
        if high - low <= ROWS_IN_LEAF:
            continue
        middle = (low + 1 + high) // 2
        distances = _distances(points[order[low + 1:high]], points[order[low]])
        nearer = np.argpartition(distances, middle - low - 1)
        radii[low] = distances[nearer[middle - low - 1]]
        order[low + 1:high] = order[low + 1:high][nearer]
        open_ranges += [(low + 1, middle), (middle, high)]
    return order, radii


class Search:
    """The best rows of one shard for a batch of queries."""

    def __init__(self, points: np.ndarray, radii: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int,
                 longest: float, kept_bound: float):
        self.points, self.radii, self.queries, self.kept_bound = points, radii, queries, kept_bound
        self.constant = (queries ** 2).sum(axis=1) + longest ** 2  # squared distance = constant - 2 * inner product
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)
        self.least = least.copy()  # inner product that a row must exceed
        self.visit(0, len(points), np.arange(len(queries)))

    def compare(self, low: int, high: int, active: np.ndarray) -> np.ndarray:
        """Inner products with a range of rows; the best of them are kept."""
        scores = self.queries[active] @ self.points[low:high].T
        row, column = np.nonzero(scores > self.least[active, None])
        if len(row):
            some, first, count = np.unique(row, return_index=True, return_counts=True)
            slot = np.arange(len(row)) - np.repeat(first, count)
            new_scores, new_rows = np.full((len(some), count.max()), -np.inf), np.full((len(some), count.max()), -1)
            line = np.repeat(np.arange(len(some)), count)
            new_scores[line, slot], new_rows[line, slot] = scores[row, column], low + column
            better, k = active[some], self.scores.shape[1]
            both = np.concatenate([self.scores[better], new_scores], axis=1)
            best = np.argpartition(-both, k - 1, axis=1)[:, :k]
            self.scores[better] = np.take_along_axis(both, best, 1)
            self.found[better] = np.take_along_axis(np.concatenate([self.found[better], new_rows], axis=1), best, 1)
            self.least[better] = np.maximum(self.least[better], self.scores[better].min(axis=1))
        return scores

    def reach(self, active: np.ndarray) -> np.ndarray:
        """Distance within which a better row must lie, relaxed."""
        return self.kept_bound * np.sqrt(np.maximum(self.constant[active] - 2 * self.least[active], 0))

    def visit(self, low: int, high: int, active: np.ndarray) -> None:
        if not len(active) or low == high:
            return
        if high - low <= ROWS_IN_LEAF:
            self.compare(low, high, active)
            return
        product = self.compare(low, low + 1, active)[:, 0]
        gap = np.sqrt(np.maximum(self.constant[active] - 2 * product, 0)) - self.radii[low]
        middle, inside = (low + 1 + high) // 2, gap <= 0
        self.visit(low + 1, middle, active[inside])
        self.visit(middle, high, active[~inside])
        near = np.abs(gap) <= self.reach(active)  # the other side may hold a better row
        self.visit(middle, high, active[inside & near])
        self.visit(low + 1, middle, active[~inside & near])


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Sorted rows as one iterator of slices for each value of the key columns."""

    def slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            values = np.column_stack([batch[key].to_numpy() for key in keys])
            starts = [0, *np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1, len(values)]
            for low, high in zip(starts, starts[1:]):
                if low < high:
                    yield tuple(values[low].tolist()), batch.slice(low, high - low)

    for key, found in groupby(slices(), key=lambda part: part[0]):
        yield key, (rows for _, rows in found)


def _column(parts: list[pa.RecordBatch], name: str) -> pa.Array:
    return pa.concat_arrays([part[name] for part in parts])


class VantageIndex:
    """Every distinct vector of a table in vantage-point trees of bounded size, stored as Parquet rows in tree order.

    ``entries`` has one row for each distinct vector: ``entry`` (its smallest id), ``vector`` and ``ids``, its ``copies``
    smallest ids, which are all that a list of neighbours can show. ``trees`` has the same entries by shard and position.
    """

    def __init__(self, vectors: DataFrame, copies: int):
        by_vector = Window.partitionBy("vector").orderBy("id")
        first = vectors.filter(F.col("vector").isNotNull()).select("id", "vector").withColumn("place", F.dense_rank().over(by_vector))
        grouped = first.filter(F.col("place") <= copies).groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
        self.entries = stored(grouped.select(F.col("ids")[0].alias("entry"), "vector", "ids"), "vector-entries")
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        count, width, longest = self.entries.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(length)).first()
        self.width, self.longest = width or 1, longest or 0.0
        self.regions = self._fit_regions(count)
        self.shards_in_region = -(-count // (ROWS_IN_SHARD * 2 ** self.regions.depth)) or 1
        self.trees = stored(self._planted(), "vantage-trees")

    def _fit_regions(self, count: int) -> Regions:
        """Split space by a sample of bounded size, so that each region holds about as many vectors."""
        depth = 0
        while ROWS_IN_SHARD << depth < count and SAMPLE_IN_REGION << depth + 1 <= SAMPLE_ROWS:
            depth += 1
        if not depth:
            return Regions(np.zeros((0, self.width + 1)), 0)
        sample = self.entries.select("vector").sample(min(1.0, 1.2 * SAMPLE_ROWS / count), seed=1).limit(SAMPLE_ROWS).toArrow()
        return Regions(_lifted(_rows(_column(sample.to_batches(), "vector"), self.width), self.longest), depth)

    def _planted(self) -> DataFrame:
        width, longest, regions, shards = self.width, self.longest, self.regions, self.shards_in_region

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points, entries = _lifted(_rows(batch["vector"], width), longest), batch["entry"].to_numpy()
                shard = regions.home(points, entries) * shards + entries % shards
                yield pa.record_batch({"shard": pa.array(shard, pa.int64()), "entry": batch["entry"], "vector": batch["vector"]})

        def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, parts in _runs(batches, "shard"):
                rows = pa.Table.from_batches(parts)
                order, radii = tree_order(_lifted(_rows(_column(rows.to_batches(), "vector"), width), longest))
                ordered = rows.take(pa.array(order)).append_column("position", pa.array(np.arange(len(order))))
                yield from ordered.append_column("radius", pa.array(radii)).to_batches()

        dealt = self.entries.select("entry", "vector").mapInArrow(deal, "shard long, entry long, vector array<double>")
        return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(
            plant, "shard long, entry long, vector array<double>, position long, radius double")

    def route(self, asked: DataFrame, kept_bound: float, home: bool) -> DataFrame:
        """Send queries (asked, vector, least) to their home shards, or else to all others in reach of a better vector."""
        width, longest, regions, shards = self.width, self.longest, self.regions, self.shards_in_region

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, len(batch), QUERIES_IN_BATCH):
                    part = batch.slice(low, QUERIES_IN_BATCH)
                    queries = _rows(part["vector"], width)
                    points = np.column_stack([queries, np.zeros(len(queries))])
                    row, region = np.arange(len(points)), regions.home(points, part["asked"].to_numpy())
                    if not home:
                        least = part["least"].to_numpy()
                        reach = np.sqrt(np.maximum((queries ** 2).sum(axis=1) + longest ** 2 - 2 * least, 0))
                        own = region
                        row, region = regions.within_reach(points, kept_bound * reach)
                        row, region = row[region != own[row]], region[region != own[row]]
                    shard = (region[:, None] * shards + np.arange(shards)).ravel()
                    sent = part.take(pa.array(np.repeat(row, shards)))
                    yield pa.record_batch({"shard": pa.array(shard, pa.int64()), **{c: sent[c] for c in ("asked", "vector", "least")}})

        return asked.mapInArrow(send, "shard long, asked long, vector array<double>, least double")

    def search(self, sent: DataFrame, blocks: int, k: int, kept_bound: float) -> DataFrame:
        """The ``k`` best entries of each shard for the queries sent to it: asked, entry, score."""
        width, longest = self.width, self.longest

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = None
            for (_, _, asks), parts in _runs(batches, "shard", "block", "asks"):
                if not asks:
                    rows = list(parts)
                    tree = _lifted(_rows(_column(rows, "vector"), width), longest), _column(rows, "radius").to_numpy(), _column(rows, "number").to_numpy()
                    continue
                for part in parts if tree else ():
                    for low in range(0, len(part), QUERIES_IN_BATCH):
                        some = part.slice(low, QUERIES_IN_BATCH)
                        queries = _rows(some["vector"], width)
                        best = Search(tree[0], tree[1], np.column_stack([queries, np.zeros(len(queries))]), some["radius"].to_numpy(), k, longest, kept_bound)
                        row, place = np.nonzero(best.found >= 0)
                        yield pa.record_batch({"asked": some["number"].take(pa.array(row)), "entry": pa.array(tree[2][best.found[row, place]]),
                                               "score": pa.array(best.scores[row, place])})
                tree = None  # the next shard may hold queries only

        block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        trees = self.trees.select("shard", block.alias("block"), F.lit(0).alias("asks"), "position", F.col("entry").alias("number"), "vector", "radius")
        queries = sent.select("shard", F.pmod(F.xxhash64("asked"), F.lit(blocks)).cast("int").alias("block"), F.lit(1).alias("asks"),
                              F.lit(0).cast("long").alias("position"), F.col("asked").alias("number"), "vector", F.col("least").alias("radius"))
        return (trees.union(queries).repartition("shard", "block").sortWithinPartitions("shard", "block", "asks", "position")
                .mapInArrow(answer, "asked long, entry long, score double"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, kept_bound: float = KEPT_BOUND) -> DataFrame:
    """About the ``k`` vectors with the largest inner product with each query, the row of its own id left out.

    Both tables have id (long) and vector (array<double>, see ``usable_vector``). Returns query_id, rank from 1, vec_id and
    score (double, summed in the order of the components), equal scores by smaller id; a query has fewer rows if there are
    fewer vectors. NULL vectors take no part, shorter vectors count as filled up with zeros, repeated rows count once, and
    empty tables give an empty result.

    Vectors are dealt to shards by the upper levels of a vantage-point tree and indexed there. Each different query vector
    searches its home shard first; the score of its last result there tells which other shards and branches may hold a
    better one. ``kept_bound`` is the share of that reach which is searched: 1 finds exactly the nearest vectors.
    """
    index = VantageIndex(vectors, k + 1)
    queries = stored(queries.filter(F.col("vector").isNotNull()).select("id", "vector").distinct(), "vector-queries")
    asked = stored(queries.groupBy("vector").agg(F.min("id").alias("asked")), "vector-queries")
    blocks = -(-asked.count() // QUERIES_IN_TASK) or 1
    unknown = asked.withColumn("least", F.lit(float("-inf")))
    near = stored(index.search(index.route(unknown, kept_bound, home=True), blocks, k + 1, kept_bound), "near-vectors")
    place = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score")))
    last = near.withColumn("place", place).filter(F.col("place") == k + 1).select("asked", F.col("score").alias("least"))
    known = asked.join(last, "asked", "left").select("asked", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    far = index.search(index.route(known, kept_bound, home=False), blocks, k + 1, kept_bound)
    best = near.union(far).withColumn("place", place).filter(F.col("place") <= k + 1).select("asked", "entry")

    scored = (best.join(index.entries.withColumnRenamed("vector", "other"), "entry").join(asked, "asked")
              .select("asked", F.explode("ids").alias("vec_id"), inner_product("vector", "other").alias("score")))
    order = [F.desc("score"), "vec_id"]
    listed = scored.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(*order))).filter(F.col("place") <= k + 1)
    named = queries.join(asked, "vector").select("asked", F.col("id").alias("query_id"))
    others = listed.join(named, "asked").filter(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return others.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
