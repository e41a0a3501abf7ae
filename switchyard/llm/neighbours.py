"""Nearest neighbours by inner product, with balanced posting lists and an exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.sampling import bounded_sample
from switchyard.session import materialize

LIST_SIZE = 2048
MOST_LISTS = 8192
GROUP_SIZE = 2048


class CentreGraph:
    """Cluster centres, each linked to its nearest ones, searched by walking the links."""

    def __init__(self, centres: np.ndarray, links: int = 16, entries: int = 32):
        self.centres, self.norms = centres, (centres**2).sum(axis=1)
        links = min(links, len(centres) - 1) + 1  # each is linked to itself too
        blocks = (centres[at : at + 512] for at in range(0, len(centres), 512))
        self.links = np.concatenate([np.argpartition(self.distances(block), links - 1, axis=1)[:, :links] for block in blocks])
        self.entries = np.linspace(0, len(centres) - 1, min(entries, len(centres))).astype(int)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of vectors from all centres."""
        squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ self.centres.T + self.norms
        return np.sqrt(np.maximum(squares, 0))

    def walk(self, vector: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nearest centres that links lead to, nearest first, and their distances."""
        best, nodes = None, self.entries
        while True:
            away = np.sqrt(np.maximum(((self.centres[nodes] - vector) ** 2).sum(axis=1), 0))
            order = np.argsort(away, kind="stable")[:width]
            if best is not None and np.array_equal(nodes[order], best):
                return best, away[order]
            best = nodes[order]
            nodes = np.unique(np.concatenate([best, self.links[best].ravel()]))

    def within(self, vector: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """The centres at most `ratio` times as far as the nearest one, nearest first, and their distances.

        The walk grows wider until it meets a centre beyond that, so their number has no limit.
        """
        width = 16
        while True:
            nodes, away = self.walk(vector, width)
            if len(nodes) < width:  # links lead to no more, so look at all
                away = self.distances(vector[None])[0]
                nodes = np.argsort(away, kind="stable")
                away = away[nodes]
            if len(nodes) < width or away[-1] > ratio * away[0] or len(nodes) == len(self.centres):
                near = away <= ratio * away[0]
                return nodes[near], away[near]
            width *= 2


def balanced_centres(sample: np.ndarray, leaves: int, seed: int = 3) -> np.ndarray:
    """Centres of equal parts of a sample, made by halving it along its longest direction."""
    random, parts = np.random.default_rng(seed), [sample]
    while len(parts) < leaves and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            offsets = part - part.mean(axis=0)
            direction = random.normal(size=part.shape[1])
            for _ in range(4):
                direction = offsets.T @ (offsets @ direction)
                direction /= np.linalg.norm(direction) or 1
            order = np.argsort(offsets @ direction, kind="stable")
            halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        parts = halves
    return np.unique(np.stack([part.mean(axis=0) for part in parts]), axis=0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    sample: int = 20_000,
    copies: int = 4,
    margin: float = 1.01,
    reach: float = 1.02,
    check: bool = True,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """The k rows of largest inner product for each row where the column is_query holds.

    Columns query_id, rank (from 1), the neighbour's id and score, the inner product in double
    precision; ties go to the smaller id. A row is never its own neighbour, but repeated rows
    are neighbours of each other. Vectors that are null, zero, hold null or non-finite
    components or differ in length from most others take no part.

    Centres of about 2048 vectors each come from a sample of bounded size. One more component
    gives all vectors the same length, so that the largest product is the shortest distance.
    Every vector is filed under its nearest centre, and near the boundary of clusters also under
    up to `copies` - 1 others that are at most `margin` times as far. Centres are found through a
    graph that every task holds. A query reads the lists of all centres at most `reach` times as
    far as its nearest one.

    An exact check follows: the k-th best vector found says how near a neighbour must be, and the
    query also reads every other list whose radius lets it hold a nearer one. So no neighbour is
    missed. Where vectors form no clusters that is most lists, and the work grows with queries
    times vectors. Without `check` the search stays approximate and reads the first lists only; it
    then needs a greater reach (1.1 found 0.99 of the neighbours among 50,000 such vectors).
    Long lists and many queries of one list are cut into groups of 2048, so a very common vector
    does not fill one task.
    """
    context = vectors.sparkSession.sparkContext
    x = F.transform(F.col(embedding), lambda value: value.cast("double"))
    clean = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("id"), x.alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where("forall(x, v -> coalesce(abs(v) < double('infinity'), false)) and exists(x, v -> v <> 0)")
    clean = materialize(clean.withColumn("norm", F.expr("sqrt(aggregate(x, 0D, (s, v) -> s + v * v))")))
    sizes = clean.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"), F.max("norm").alias("norm")).collect()
    size, total, longest = max(map(tuple, sizes), key=lambda row: row[1::-1], default=(0, 0, 1.0))
    clean = clean.where(F.size("x") == size)

    def lifted(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([rows, np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))[:, None]], axis=1)

    lists = min(MOST_LISTS, max(1, total // LIST_SIZE))
    chosen = bounded_sample(clean.withColumn("all", F.lit(1)), "all", "row", sample).select("x").collect() if total else []
    centres = balanced_centres(lifted(np.array([row[0] for row in chosen])), lists) if chosen else np.zeros((1, size + 1))
    shared = context.broadcast(CentreGraph(centres))

    def matrix(table) -> np.ndarray:
        x = table["x"]
        return np.array((x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x).flatten()).reshape(len(table), -1)

    def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.slice(at, 256) for batch in batches for at in range(0, len(batch), 256))

    def file_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches):
            found = [shared.value.within(point, margin) for point in lifted(matrix(part))]
            rows = np.repeat(np.arange(len(found)), [len(nodes[:copies]) for nodes, _ in found])
            lists, away = (np.concatenate([values[n][:copies] for values in found]) for n in (0, 1))
            at_home = np.diff(rows, prepend=-1) > 0  # a vector's nearest centre comes first
            columns = [pa.array(lists.astype(np.int32)), pa.array(away), pa.array(at_home)]
            columns += [column.take(pa.array(rows)) for column in part.columns]
            yield pa.RecordBatch.from_arrays(columns, ["list", "away", "home", "row", "id", "x"])

    id_kind = vectors.schema[vec_id].dataType.simpleString()
    kind = f"row long, id {id_kind}, x array<double>"
    filed = materialize(clean.select("row", "id", "x").mapInArrow(file_under, f"list int, away double, home boolean, {kind}"))
    radii = np.full(len(centres), -np.inf)
    for number, away in filed.where("home").groupBy("list").agg(F.max("away")).collect():
        radii[number] = away

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists that each query reads: first by distance ratio, then all others that can hold a better vector."""
        for part in parts_of(batches):
            points = matrix(part)
            ends = np.concatenate([points, np.zeros((len(part), 1))], axis=1)
            if part["lists"].null_count:
                lists = [np.sort(shared.value.within(point, reach)[0]) for point in ends]
            else:
                away = shared.value.distances(ends)
                least = part["least"].fill_null(-np.inf).to_numpy(zero_copy_only=False)
                far = np.sqrt(np.maximum((points**2).sum(axis=1) + longest**2 - 2 * least, 0))
                # A little more than the exact distance, for rounding.
                reads = away - radii <= far[:, None] + 1e-6 * (away + longest)
                lists = [np.setdiff1d(np.nonzero(row)[0], seen) for row, seen in zip(reads, part["lists"].to_pylist())]
            names = ["row", "id", "x", "least"]
            chosen = pa.array([row.astype(np.int32) for row in lists], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*map(part.column, names), chosen], [*names, "lists"])

    kind += ", least double, lists array<int>"
    queries = clean.where("asks").select("row", "id", "x", F.lit(None).cast("double").alias("least"), F.lit(None).cast("array<int>").alias("lists"))
    first = materialize(queries.mapInArrow(choose, kind))

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by([("id", "ascending"), ("row", "ascending")])
        q, x = matrix(queries), matrix(others)
        own, rows = queries["row"].to_numpy(), others["row"].to_numpy()
        least = queries["least"].combine_chunks().fill_null(-np.inf).to_numpy(zero_copy_only=False) / longest**2 - 1e-11
        found = [np.zeros((2, 0), int)]
        for at in range(0, len(q) if len(x) else 0, 256):
            # Rounding makes equal vectors tie, whatever the order of the sums.
            scores = np.round(q[at : at + 256] @ x.T / longest**2, 12)
            scores[own[at : at + 256, None] == rows] = -np.inf
            limit = least[at : at + 256]
            if len(x) > k:
                limit = np.maximum(limit, np.partition(scores, -k, axis=1)[:, -k])
            query, other = np.nonzero((scores >= limit[:, None]) & (scores > -np.inf))
            order = np.lexsort((other, -scores[query, other], query))
            query, other = query[order], other[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append(np.stack([at + query[best], other[best]]))
        query, other = np.concatenate(found, axis=1)
        return pa.table({
            "query": queries["row"].take(pa.array(query)), "query_id": queries["id"].take(pa.array(query)),
            "row": others["row"].take(pa.array(other)), "id": others["id"].take(pa.array(other)),
            "score": (q[query] * x[other]).sum(axis=1),
        })

    def read_lists(asked: DataFrame, filed: DataFrame) -> DataFrame:
        """The k best vectors of each list for each query that reads it."""
        asked = asked.withColumn("list", F.explode("lists")).drop("lists")
        cut = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / GROUP_SIZE).alias(name))
        groups = F.broadcast(cut(filed, "parts").join(cut(asked, "blocks"), "list"))  # a row for each list
        of = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
        left = asked.join(groups, "list").select("list", every("parts").alias("part"), of("blocks").alias("block"), "row", "id", "x", "least")
        right = filed.join(groups, "list").select("list", of("parts").alias("part"), every("blocks").alias("block"), "row", "id", "x")
        keys = ("list", "part", "block")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            compare, f"query long, query_id {id_kind}, row long, id {id_kind}, score double"
        )

    def ranked(near: DataFrame) -> DataFrame:
        best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
        once = near.dropDuplicates(["query", "row"])  # a vector may stand in several lists
        return once.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    near = ranked(read_lists(first, filed))
    if check:
        near = materialize(near)
        least = near.where(F.col("rank") == k).select(F.col("query").alias("row"), F.col("score").alias("least"))
        others = first.drop("least").join(least, "row", "left").select("row", "id", "x", "least", "lists")
        further = read_lists(materialize(others.mapInArrow(choose, kind)), filed.where("home"))
        near = ranked(near.drop("rank").unionByName(further))
    return near.select("query_id", "rank", F.col("id").alias(vec_id), "score")
