"""Near-duplicate embeddings, found by sorting vectors along random projections.

A pass orders all vectors lexicographically by the signs of many random projections, so
vectors with a small angle tend to stand close together, and compares each with its
neighbours in that order.  Links of all passes are united.  Inside the groups that result,
every two vectors are then compared to count links.

The more vectors there are and the denser they lie, the more of them stand between two that
link.  Probes, placed just within linking distance of some of the vectors, tell how often a
pass would miss such a link, and so how many passes are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.llm.frames import join_hot, settled
from logroute.llm.graphs import components, roots

PASSES = 16
WINDOW = 256
BLOCK = 1024
PROBES = 512
MISSED = 0.0001  # links inside a dense topic are missed more often than those of probes
_BITS = 62


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    found = np.array(column.to_pylist(), np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # squares then neither overflow nor vanish
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _keys(x: np.ndarray, turn: int) -> np.ndarray:
    """The signs of a pass's projections as integers that sort like them."""
    size = x.shape[1]
    signs = x @ np.random.default_rng([turn, size]).normal(size=(size, _BITS)) > 0
    return signs @ (1 << np.arange(_BITS - 1, -1, -1))


def _probes(vectors: DataFrame, cosine: float) -> dict[int, np.ndarray]:
    """By size, one vector at just `cosine` from each of `PROBES` vectors, in a random direction."""
    some = vectors.where("size > 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).select("size", "embedding").toArrow()
    found = {}
    for size in np.unique(some["size"].to_numpy()).tolist():
        x = _unit(some.filter(pa.array(some["size"].to_numpy() == size))["embedding"])
        aside = np.random.default_rng(size).normal(size=x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        found[size] = cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * aside
    return found


def _folded(vectors: DataFrame, start: dict[int, np.ndarray], fold: Callable[[np.ndarray, np.ndarray], None], join: tuple) -> dict[int, np.ndarray]:
    """Folds the vectors of each size into a copy of its `start` in every task, and joins the
    copies: their entries [:, 0] by the first function of `join`, [:, 1] by the second."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {size: x.copy() for size, x in start.items()}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.intersect1d(sizes, [*state]).tolist():
                fold(_unit(batch.filter(pa.array(sizes == size)).column("embedding")), state[size])
        for size, x in state.items():
            low, high = x[:, 0].ravel(), x[:, 1].ravel()
            yield pa.record_batch([pa.array(np.full(len(low), size, np.int32)), pa.array(np.arange(len(low))), pa.array(low), pa.array(high)], ["size", "at", "low", "high"])

    rows = vectors.select("size", "embedding").mapInArrow(run, "size int, at bigint, low bigint, high bigint")
    rows = rows.groupBy("size", "at").agg(join[0]("low").alias("low"), join[1]("high").alias("high")).toArrow().sort_by("at")
    found = {}
    for size, x in start.items():
        some = rows.filter(pa.array(rows["size"].to_numpy() == size))
        found[size] = np.stack([some[side].to_numpy().reshape(len(x), -1) for side in ("low", "high")], axis=1)
    return found


def _meeting(vectors: DataFrame, probes: dict[int, np.ndarray], cosine: float, window: int, turns: range) -> np.ndarray:
    """For each pass and probe, how likely the probe would be compared with a vector it links to."""
    at = {size: np.stack([_keys(x, turn) for turn in turns]) for size, x in probes.items()}
    none = np.array([-1, 1 << _BITS])[:, None]

    def nearest(x: np.ndarray, ends: np.ndarray) -> None:
        size = x.shape[1]
        row, probe = np.nonzero(x @ probes[size].T >= cosine - 1e-9)
        for k, turn in enumerate(turns if len(row) else ()):
            keys, own = _keys(x, turn)[row], at[size][k][probe]
            below = keys <= own
            np.maximum.at(ends[k, 0], probe[below], keys[below])
            np.minimum.at(ends[k, 1], probe[~below], keys[~below])

    ends = _folded(vectors, {size: np.tile(none, (len(turns), 1, x.shape[1])) for size, x in at.items()}, nearest, (F.max, F.min))

    def between(x: np.ndarray, gaps: np.ndarray) -> None:
        size = x.shape[1]
        for k, turn in enumerate(turns):
            keys = np.sort(_keys(x, turn))
            middle = np.searchsorted(keys, at[size][k], "right")
            gaps[k, 0] += middle - np.searchsorted(keys, ends[size][k, 0], "right")
            gaps[k, 1] += np.searchsorted(keys, ends[size][k, 1]) - middle

    gaps = _folded(vectors, {size: np.zeros_like(x) for size, x in ends.items()}, between, (F.sum, F.sum))
    # Two places share a block and the window behind it the more surely, the closer they are.
    likely = [np.where(ends[size] == none, 0, np.clip((BLOCK + window - 1 - gaps[size]) / BLOCK, 0, 1)).max(axis=1) for size in probes]
    return np.concatenate(likely, axis=1)


def passes_needed(vectors: DataFrame, cosine: float, window: int, least: int) -> int:
    """The number of passes, `least` or more, after which probes miss at most `MISSED` of their links.

    Reads `vec_id`, `size` and `embedding`.
    """
    probes = _probes(vectors, cosine)
    missed, done = np.ones(sum(map(len, probes.values()))), 0
    while len(missed):
        for likely in _meeting(vectors, probes, cosine, window, range(done, done + max(PASSES, done))):
            missed, done = missed * (1 - likely), done + 1
            if done >= least and missed.mean() <= MISSED:
                return done
    return least


def _in_order(vectors: DataFrame, passes: int) -> DataFrame:
    """For each pass the place of every vector in the order of its projections' signs.

    Returns `vec_id`, `size` (dimensions), `embedding` and `place`, unique over all passes.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                x = _unit(some.column("embedding"))
                for turn in range(passes):
                    turns = pa.array(np.full(len(x), turn, np.int32))
                    yield pa.record_batch([*some.columns, turns, pa.array(_keys(x, turn))], [*some.schema.names, "turn", "key"])

    schema = "vec_id bigint, embedding array<double>, size int, turn int, key bigint"
    keyed = vectors.select("vec_id", "embedding", "size").mapInArrow(project, schema)
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(partitions, "size", "turn", "key", "vec_id").sortWithinPartitions("size", "turn", "key", "vec_id")
    # The id holds the partition's number above 33 bits and the row's place in it below.
    ordered = settled(ordered.select("vec_id", "size", "embedding", F.monotonically_increasing_id().alias("at")))
    partition = F.shiftright("at", 33)
    counts = ordered.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    ahead = np.cumsum([0, *(x["count"] for x in counts)])[:-1].tolist()
    ahead = vectors.sparkSession.createDataFrame([(x["partition"], n) for x, n in zip(counts, ahead)], "partition bigint, ahead bigint")
    placed = ordered.withColumn("partition", partition).join(F.broadcast(ahead), "partition")
    return placed.select("vec_id", "size", "embedding", (F.col("ahead") + F.col("at") % (1 << 33)).alias("place"))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Groups of vectors joined by links of cosine `cosine` or more, in double precision.

    Reads `vec_id` and `embedding`.  Returns `vec_id`, `n_links` (other vectors linked
    directly), `component_id` (the smallest vec_id reachable by links) and `kept`, true for
    that vector.  A vector that is null, empty, zero or holds null or non-finite components
    links with nothing, and vectors of different sizes never link.  Rows without a vec_id are
    left out; of rows that repeat one, the greatest embedding counts.

    Equal vectors are compared as one.  Every vector meets at least `window` neighbours on
    either side in each pass, across the borders of partitions.  There are `passes` of them, or
    as many more as the number and density of the vectors ask for, so that few links are
    missed where no other link joins their ends.  Links are kept as spanning forests, so a
    large group gives a row for each vector, not for each pair.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    content = F.when(usable, F.concat_ws("/", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    rows = settled(rows.withColumn("content", content))
    one = rows.where("content is not null").groupBy("content")
    one = one.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    one = settled(one.withColumn("size", F.size("embedding")))

    def link(table: pa.Table) -> pa.Table:
        found = []
        for size in np.unique(table["size"].to_numpy()).tolist():
            some = table.filter(pa.array(table["size"].to_numpy() == size)).sort_by("vec_id")
            x, ids = _unit(some["embedding"]), some["vec_id"].to_numpy()
            root = ids[roots(x @ x.T >= cosine)]
            found.append(pa.table({"a": ids, "b": root}).filter(pa.array(ids != root)))
        return pa.concat_tables(found)

    distinct = one.withColumnRenamed("first_id", "vec_id")
    placed = _in_order(distinct, passes_needed(distinct, cosine, window, passes))
    block, rest = F.floor(F.col("place") / BLOCK), F.col("place") % BLOCK
    blocks = F.when((rest < window) & (block > 0), F.array(block - 1, block)).otherwise(F.array(block))
    links = placed.select("vec_id", "size", "embedding", F.explode(blocks).alias("block")).groupBy("block").applyInArrow(link, "a bigint, b bigint")
    groups = settled(components(links).withColumnsRenamed({"node": "first_id", "component": "component_id"}))

    # Every two tiles of a group meet once; each tells its vectors how many links they have.
    tiles = groups.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).alias("tiles"))
    held = join_hot(groups, tiles, "component_id", "first_id").withColumn("tile", F.pmod(F.xxhash64("first_id"), F.col("tiles")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least("tile", t).alias("i"), F.greatest("tile", t).alias("j")))
    held = held.join(one, "first_id").select("component_id", "first_id", "copies", "embedding", "tile", F.explode(pairs).alias("pair"))

    def count(table: pa.Table) -> pa.Table:
        x, ids, copies, tile = _unit(table["embedding"]), table["first_id"], table["copies"].to_numpy(), table["tile"].to_numpy()
        linked = (x @ x.T >= cosine) | np.eye(len(x), dtype=bool)
        if table["across"][0].as_py():
            linked &= tile[:, None] != tile
        return pa.table({"first_id": ids, "n": linked @ copies})

    across = (F.col("pair.i") != F.col("pair.j")).alias("across")
    counts = held.select("first_id", "copies", "embedding", "tile", across, F.concat_ws("/", "component_id", "pair.i", "pair.j").alias("pair"))
    counts = counts.groupBy("pair").applyInArrow(count, "first_id bigint, n bigint").groupBy("first_id").agg(F.sum("n").alias("n"))
    one = one.select("content", "first_id", "copies").join(groups, "first_id", "left").join(counts, "first_id", "left")
    one = one.select("content", F.coalesce("component_id", "first_id").alias("component_id"), (F.coalesce("n", "copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    found = join_hot(rows.drop("embedding"), one, "content", "vec_id", "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
