"""Nearest vectors by inner product, with neighbour graphs built by NN-descent.

Near vectors lie in the same cell, and cells are cut into shards of bounded size. Each
shard's graph starts from exact neighbours within small blocks and improves by joins: the
neighbours of a vector's neighbours are likely neighbours of its own. A query walks the
graphs of the cells nearest to it, greedily from its own neighbours and a few other entry
points, and the shards' best are merged. For the cells, one more coordinate gives all vectors
the same length, so that near in angle is near by inner product.

How many cells a query visits and how far it walks depends on the vectors: where they form
clusters little is enough, where they are spread evenly it takes much more. Both are chosen
by what a bounded sample of queries finds of its true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import saved
from tickloom.session import ship_package
from tickloom.sources.tables import read_table

SHARD_VECTORS = 4096
BLOCK_VECTORS = 256
BLOCK_QUERIES = 1024
# Cells are fitted on a sample of this many vectors for each. Above MAX_CELLS, cells have more shards.
MAX_CELLS = 1024
CELL_SAMPLE = 16
CELL_ROUNDS = 8
DEGREE = 20
STARTS = 2
ROUNDS = 4
ENTRY_POINTS = 64
# Pools to choose from. A walk with the last one ends only when it has seen all that the graph links.
POOLS = (64, 192, 576, 2 * SHARD_VECTORS)
STEPS = 8
# True neighbours are computed for so many queries; the cells visited must hold the first share
# of them, and the walks find the second.
SAMPLE_QUERIES = 128
HELD = 0.985
FOUND = 0.965


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _block_graph(rows: pd.DataFrame, degree: int) -> pd.DataFrame:
    vectors, ids = _matrix(rows["original"]), rows["vec_id"].to_numpy()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    lists = [ids[_best(s, ids, min(degree, len(ids) - 1))] for s in scores]
    return pd.DataFrame({"shard": rows["shard"], "vec_id": ids, "near": lists})


def _improve(vectors: pd.DataFrame, candidates: pd.DataFrame, degree: int) -> pd.DataFrame:
    """Keep the best of each vector's candidates."""
    vectors = vectors.sort_values("vec_id")
    matrix, ids = _matrix(vectors["original"]), vectors["vec_id"].to_numpy()
    lists = []
    for vec_id, found in zip(candidates["vec_id"], candidates["found"], strict=True):
        at = np.searchsorted(ids, np.unique(np.concatenate(found)))
        own = np.searchsorted(ids, vec_id)
        at = at[at != own]
        lists.append(ids[at[_best(matrix[at] @ matrix[own], ids[at], degree)]])
    return candidates[["shard", "vec_id"]].assign(near=pd.Series(lists, candidates.index, dtype=object))


def _neighbour_table(ids: np.ndarray, near: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Links of a shard in both directions, as positions: flat targets and where each list ends."""
    sizes = near.map(len).to_numpy()
    source = np.repeat(np.arange(len(ids)), sizes)
    target = np.searchsorted(ids, np.concatenate([*near, np.zeros(0, np.int64)]).astype(np.int64))
    both = np.unique(np.concatenate([source * len(ids) + target, target * len(ids) + source]))
    return both % len(ids), np.searchsorted(both // len(ids), np.arange(len(ids) + 1))


def _walk(query: np.ndarray, matrix: np.ndarray, links: np.ndarray, ends: np.ndarray,
          entries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search: expand the nearest vectors until none of a pool of ``size`` is left to expand."""
    seen = np.zeros(len(matrix), dtype=bool)
    done = np.zeros(len(matrix), dtype=bool)
    seen[entries] = True
    pool, scores = entries, matrix[entries] @ query
    while True:
        if len(pool) > size:
            top = np.argpartition(-scores, size)[:size]
            pool, scores = pool[top], scores[top]
        fresh = np.flatnonzero(~done[pool])
        if not len(fresh):
            return pool, scores
        fresh = pool[fresh[np.argsort(-scores[fresh])[:size // STEPS]]]
        done[fresh] = True
        found = np.concatenate([links[ends[i]:ends[i + 1]] for i in fresh])
        found = np.unique(found[~seen[found]])
        seen[found] = True
        pool, scores = np.concatenate([pool, found]), np.concatenate([scores, matrix[found] @ query])


def _search(index: pd.DataFrame, queries: pd.DataFrame, k: int, pool_size: int) -> pd.DataFrame:
    """The best ``k`` of one shard for each query of a block."""
    columns = {"query_id": [], "vec_id": [], "score": []}
    if len(index) and len(queries):
        index = index.sort_values("vec_id")
        ids, matrix = index["vec_id"].to_numpy(), _matrix(index["original"])
        links, ends = _neighbour_table(ids, index["near"])
        spread = np.linspace(0, len(ids) - 1, ENTRY_POINTS).astype(np.int64)
        for query_id, query in zip(queries["vec_id"], _matrix(queries["original"]), strict=True):
            own = np.flatnonzero(ids == query_id)
            near = [links[ends[i]:ends[i + 1]] for i in own]
            pool, scores = _walk(query, matrix, links, ends, np.unique(np.concatenate([spread, own, *near])), pool_size)
            other = ids[pool] != query_id
            pool, scores = pool[other], scores[other]
            best = _best(scores, ids[pool], k)
            columns["query_id"] += [query_id] * len(best)
            columns["vec_id"] += ids[pool[best]].tolist()
            columns["score"] += [float(matrix[i] @ query) for i in pool[best]]
    return pd.DataFrame(columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, original``: one row per id, without null, zero and non-finite vectors and those
    of another length than most."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("original")) \
        .where("vec_id is not null and forall(original, x -> x is not null and abs(x) < double('infinity')) "
               "and exists(original, x -> x != 0)").dropDuplicates(["vec_id"])
    sizes = rows.groupBy(F.size("original").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("original") == (sizes.n if sizes else 0))


def fit_cells(vectors: DataFrame, n: int) -> np.ndarray:
    """Centres of cells of about ``SHARD_VECTORS`` of the ``n`` vectors, by k-means on a bounded sample."""
    count = min(MAX_CELLS, -(-max(n, 1) // SHARD_VECTORS))
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(CELL_SAMPLE * count).select("vector").collect()
    if not sample:
        return np.zeros((1, 1))
    points = np.unique(np.array([r.vector for r in sample]), axis=0)
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(np.int64)]
    for _ in range(CELL_ROUNDS):
        nearest = _nearness(points, centres).argmax(axis=1)
        centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def _nearness(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return points @ centres.T - (centres ** 2).sum(axis=1) / 2


def _nearest_cells(vector: Column, centres: np.ndarray, count: int) -> Column:
    """The ``count`` cells nearest to a vector, nearest first."""
    @F.pandas_udf("array<long>")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-_nearness(_matrix(vectors), centres), axis=1, kind="stable")[:, :count]))
    return nearest(vector)


def _shard(piece: Column) -> Column:
    return F.shiftleft("cell", 32) + piece


def _parts(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``cell`` and into how many parts of about ``size`` its rows are cut; as many rows as there are cells."""
    return F.broadcast(rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias(name)))


def _numbers(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def build_graph(rows: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """Neighbour lists of ``rows(shard, vec_id, original)`` by inner product, as ``shard, vec_id, near``."""
    schema = "shard long, vec_id long, near array<long>"
    # Every vector starts in several blocks, so that links lead from each block to all others.
    dealt = rows.select("shard", "vec_id", "original", F.posexplode(F.array([
        F.pmod(F.hash("vec_id", F.lit(i)), F.lit(SHARD_VECTORS // BLOCK_VECTORS)) for i in range(STARTS)])))
    graph = saved(dealt.groupBy("shard", "pos", "col").applyInPandas(partial(_block_graph, degree=degree), schema), "graph")
    for _ in range(rounds):
        links = graph.select("shard", "vec_id", F.explode("near").alias("via"))
        both = links.union(links.select("shard", F.col("via").alias("vec_id"), F.col("vec_id").alias("via"))).distinct()
        further = graph.select("shard", F.col("vec_id").alias("via"), "near")
        candidates = both.join(further, ["shard", "via"]) \
            .select("shard", "vec_id", F.array_append("near", F.col("via")).alias("near")) \
            .groupBy("shard", "vec_id").agg(F.collect_list("near").alias("found"))
        graph = saved(rows.select("shard", "vec_id", "original").groupBy("shard").cogroup(candidates.groupBy("shard"))
                      .applyInPandas(partial(_improve, degree=degree), schema), "graph")
    return graph


def true_neighbours(vectors: DataFrame, sample: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query_id, cell, score`` of the ``k`` nearest others of a few queries, by comparing all vectors."""
    if not len(sample):
        return pd.DataFrame({"query_id": [], "cell": [], "score": []})
    ids, matrix = sample["vec_id"].to_numpy(), _matrix(sample["original"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others, cells = batch["vec_id"].to_numpy(), batch["cell"].to_numpy()
            for query_id, scores in zip(ids, matrix @ _matrix(batch["original"]).T, strict=True):
                scores[others == query_id] = -np.inf
                best = _best(scores, others, k)
                best = best[scores[best] > -np.inf]
                yield pd.DataFrame({"query_id": query_id, "vec_id": others[best], "cell": cells[best], "score": scores[best]})

    found = vectors.select("vec_id", "original", "cell").mapInPandas(compare, "query_id long, vec_id long, cell long, score double")
    return _first(found, k).select("query_id", "cell", "score").toPandas()


def cells_needed(true: pd.DataFrame, sample: pd.DataFrame, centres: np.ndarray) -> int:
    """How many of its nearest cells a query visits to meet the share ``HELD`` of true neighbours."""
    if not len(true):
        return 1
    order = np.argsort(-_nearness(_matrix(sample["vector"]), centres), axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    row = pd.Series(np.arange(len(sample)), sample["vec_id"])
    places = place[row[true["query_id"]].to_numpy(), true["cell"].to_numpy()]
    return int(np.sort(places)[int(np.ceil(HELD * len(places))) - 1]) + 1


def share_found(found: pd.DataFrame, true: pd.DataFrame) -> float:
    """Share of true neighbours for which a search has one that is as near."""
    last = found["query_id"].map(true.groupby("query_id")["score"].min())
    return float((found["score"] >= last - 1e-9 * last.abs()).sum()) / max(1, len(true))


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query with their rank."""
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def _search_cells(index: DataFrame, pieces: DataFrame, queries: DataFrame, centres: np.ndarray, cells: int, k: int,
                  pool_size: int) -> DataFrame:
    """The best ``k`` that each query meets in the ``cells`` nearest to it."""
    asked = saved(queries.select("vec_id", "original", F.explode(_nearest_cells(F.col("vector"), centres, cells)).alias("cell")), "asked")
    blocks = _parts(asked, BLOCK_QUERIES, "blocks")
    asked = asked.join(blocks, "cell").join(pieces, "cell").withColumn("piece", _numbers("pieces")).select(
        _shard(F.col("piece")).alias("shard"), F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "original")
    held = index.join(blocks, "cell").withColumn("block", _numbers("blocks")).select("shard", "block", "vec_id", "original", "near")
    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")) \
        .applyInPandas(partial(_search, k=k, pool_size=pool_size), "query_id long, vec_id long, score double")
    return _first(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row that fulfils ``is_query``.

    Returns ``query_id, rank, vec_id, score``: the largest inner products found, ties to
    the smaller id, and all others where there are fewer than ``k``. Null, zero and
    non-finite vectors, null ids and other columns take no part; a repeated id counts
    once. ``is_query`` is a condition on ``vec_id``.
    """
    ship_package(vectors.sparkSession)
    usable = saved(usable_vectors(vectors, id_col, vector_col), "vectors")
    squares = F.aggregate("original", F.lit(0.0), lambda a, x: a + x * x)
    longest = F.lit(usable.agg(F.max(squares)).first()[0] or 0.0)
    # Of equal vectors, no query can have more than the first k besides itself.
    copies = Window.partitionBy("original").orderBy("vec_id")
    distinct = usable.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).select(
        "vec_id", "original", F.concat("original", F.array(F.sqrt(F.greatest(longest - squares, F.lit(0.0))))).alias("vector"))
    distinct = saved(distinct, "distinct")
    centres = fit_cells(distinct, distinct.count())

    placed = saved(distinct.withColumn("cell", _nearest_cells(F.col("vector"), centres, 1)[0]), "placed")
    pieces = _parts(placed, SHARD_VECTORS, "pieces")
    rows = saved(placed.join(pieces, "cell").withColumn("shard", _shard(F.pmod(F.xxhash64("vec_id"), "pieces"))), "rows")
    index = rows.select("cell", "shard", "vec_id", "original").join(build_graph(rows).drop("shard"), "vec_id", "left") \
        .withColumn("near", F.coalesce("near", F.array().cast("array<long>")))

    index = saved(index, "index")

    # A query as long as all vectors points at the cells with its largest inner products.
    scaled = F.concat(F.transform("original", lambda x: x * F.sqrt(longest / squares)), F.array(F.lit(0.0)))
    queries = saved(usable.where(is_query).withColumn("vector", scaled), "queries")
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_QUERIES).toPandas()
    true = true_neighbours(placed, sample, k)
    cells = cells_needed(true, sample, centres)
    asked = queries.where(F.col("vec_id").isin(sample["vec_id"].tolist()))
    for pool_size in POOLS[:-1]:
        if share_found(_search_cells(index, pieces, asked, centres, cells, k, pool_size).toPandas(), true) >= FOUND:
            break
    else:
        pool_size = POOLS[-1]
    return _search_cells(index, pieces, queries, centres, cells, k, pool_size)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0")
