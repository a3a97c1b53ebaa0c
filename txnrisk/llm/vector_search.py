"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., "iDistance", 2005).

An extra coordinate maps all vectors onto a sphere, where a higher inner product means a shorter distance.
Each vector is keyed by its nearest pivot and its distance to it. By the triangle inequality, a vector
within r of a query has a pivot distance within r of the query's distance to the same pivot. A query
therefore scans the annuli around a pivot nearest first, and prunes those further away than its current
k-th best match. The choice of pivots affects only how much is pruned, never the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.llm.arrays import list_parent_indices, concat_ranges
from txnrisk.llm.corpus import deduplicate_by_id
from txnrisk.operators.ordering import top_n_per_group
from txnrisk.operators.sampling import take_random_sample
from txnrisk.session import get_shuffle_partitions
from txnrisk.sources.scratch import checkpoint, write_scratch_table

MAX_PIVOTS = 1024
QUERIES_PER_BLOCK = 1024
ANNULI_PER_SHARD = 8

# Added to every search radius so that floating-point error cannot prune a tied match.
PRUNING_TOLERANCE = 1e-6

KEYED_VECTOR_SCHEMA = (
    "vec_id bigint, vector array<double>, pivot bigint, distance double"
)
SHARD_SCHEMA = (
    "pivot bigint, shard bigint, vec_ids binary, distances binary, vectors binary"
)
PROBE_SCHEMA = "pivot bigint, shards array<bigint>, query_ids binary, floors binary, queries binary"
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


class SphericalSpace(NamedTuple):
    """The index's metric space: its dimensions, maximum vector norm (`longest`) and pivots."""

    dimensions: int
    longest: float
    pivots: np.ndarray

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padded or truncated to the index's dimensions."""
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        lengths = vectors.value_lengths().to_numpy()
        rows = np.zeros((len(lengths), lengths.max(initial=self.dimensions)))
        rows[list_parent_indices(lengths), concat_ranges(0, lengths)] = (
            vectors.flatten().to_numpy()
        )
        return rows[:, : self.dimensions]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors onto the unit sphere by scaling them and appending a coordinate."""
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])

    def from_pivots(
        self, queries: np.ndarray, pivots: slice | int = slice(None)
    ) -> np.ndarray:
        """Return the distances from each normalized query to the pivots."""
        return _chord_distance(
            (queries / _safe_norms(queries)[:, None]) @ self.pivots[pivots, :-1].T
        )

    def radius(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector meets its score threshold."""
        return (
            _chord_distance(thresholds / _safe_norms(queries) / self.longest)
            + PRUNING_TOLERANCE
        )


class PivotStats(NamedTuple):
    """The minimum (`inner`) and maximum (`outer`) distance of a pivot's vectors, and its shard count."""

    pivot: int
    inner: float
    outer: float
    shards: int


@dataclass(frozen=True)
class PivotIndex:
    """A sharded vector index. Each shard holds vectors of a single pivot, sorted by distance to it."""

    sphere: SphericalSpace
    shells: list[PivotStats]
    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_size: int = 20_000, shard_size: int = 4096
    ) -> Self:
        """Build an index from `vec_id` and `vector` rows. Pivots are fitted on at most `sample_size` rows.

        Each pivot's vectors are hash-partitioned by id into shards of about `shard_size`, so duplicate
        vectors do not cause skew. Rows with a null id, a null vector, or a null or non-finite element
        are dropped. Rows are deduplicated by id, shorter vectors are zero-padded, and other columns
        are ignored. An empty index returns no matches.
        """
        valid_df = _filter_valid_vectors(vectors)
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, value: acc + value * value
        )
        count, dimensions, max_sq_norm = valid_df.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        sphere = SphericalSpace(
            dimensions or 1, math.sqrt(max_sq_norm or 1), np.empty(0)
        )
        sample = take_random_sample(valid_df, sample_size, "vec_id").toArrow()["vector"]
        pivot_count = min(math.ceil(math.sqrt(count) / 4), MAX_PIVOTS)
        sphere = sphere._replace(
            pivots=_fit_spherical_kmeans(
                sphere.lifted(sphere.matrix(sample)), pivot_count
            )
        )

        keyed = write_scratch_table(
            valid_df.mapInArrow(partial(_key_by_pivot, sphere), KEYED_VECTOR_SCHEMA)
        )
        stats_df = keyed.groupBy("pivot").agg(
            F.min("distance"), F.max("distance"), F.ceil(F.count("*") / shard_size)
        )
        shells = sorted(PivotStats(*row) for row in stats_df.collect())
        shard_counts = F.broadcast(
            stats_df.toDF(*PivotStats._fields).select("pivot", "shards")
        )
        assigned = keyed.join(shard_counts, "pivot").withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), "shards")
        )
        shards = assigned.groupBy("pivot", "shard").applyInArrow(
            lambda rows: _build_sorted_shard(sphere, rows), SHARD_SCHEMA
        )
        return cls(sphere, shells, checkpoint(shards))

    def search(
        self, queries: DataFrame, k: int, skip_own_id: bool = False
    ) -> DataFrame:
        """Return each query's top k matches by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

        Queries have `vec_id` and `vector` columns and follow the same rules as indexed rows. Ties are broken
        by smallest id, and a query with fewer than k candidates returns all of them. Scores of integer
        vectors are exact up to 2**53.
        """
        if k < 1:
            raise SettingError(f"k must be at least 1, not {k}")
        queries = checkpoint(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        block_count = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
        queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), block_count)
        )

        # Probe one shard of the nearest pivot first, to get a score threshold that prunes most other pivots.
        initial = self._matches(
            queries.withColumn("floor", F.lit(-math.inf)),
            k,
            skip_own_id,
            nearest_only=True,
        )
        thresholds = initial.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        bounded = queries.join(thresholds, "query_id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(-math.inf))
        )
        matches = self._matches(bounded, k, skip_own_id, nearest_only=False)
        ranked = top_n_per_group(matches, "query_id", [F.desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _matches(
        self, queries: DataFrame, k: int, skip_own_id: bool, nearest_only: bool
    ) -> DataFrame:
        plan = partial(_plan_probes, self.sphere, self.shells, nearest_only)
        probes = queries.groupBy("block").applyInArrow(
            lambda block: plan(block), PROBE_SCHEMA
        )
        probes = probes.withColumn("shard", F.explode("shards")).drop("shards")
        # Probes are few but expensive, so set the partition count explicitly to stop AQE from coalescing by size.
        partitioned = probes.repartition(
            get_shuffle_partitions(queries.sparkSession), "pivot", "shard"
        )
        joined = partitioned.join(self.shards.hint("merge"), ["pivot", "shard"])
        return joined.mapInArrow(
            partial(_search_shards, self.sphere, k, skip_own_id), MATCH_SCHEMA
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = deduplicate_by_id(
        vectors.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<double>")
        ),
        "vec_id",
    )
    return df.filter(F.forall("vector", lambda value: F.abs(value) < math.inf))


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _fit_spherical_kmeans(
    points: np.ndarray, cluster_count: int, iterations: int = 8
) -> np.ndarray:
    """Fit spherical k-means, initialized from the first points. The points must already be in random order."""
    centroids = points[:cluster_count].copy()
    for _ in range(iterations if len(centroids) else 0):
        sums = centroids / 2
        np.add.at(sums, (points @ centroids.T).argmax(1), points)
        centroids = sums / _safe_norms(sums)[:, None]
    return centroids


def _key_by_pivot(
    sphere: SphericalSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cosines = sphere.lifted(sphere.matrix(batch["vector"])) @ sphere.pivots.T
        yield batch.append_column("pivot", cosines.argmax(1)).append_column(
            "distance", _chord_distance(cosines.max(1))
        )


def _build_sorted_shard(sphere: SphericalSpace, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("distance")
    columns = {
        "vec_ids": rows["vec_id"],
        "distances": rows["distance"],
        "vectors": sphere.matrix(rows["vector"]),
    }
    serialized = {
        name: [np.asarray(values).tobytes()] for name, values in columns.items()
    }
    return pa.table(
        {"pivot": rows["pivot"][:1], "shard": rows["shard"][:1], **serialized}
    )


def _plan_probes(
    sphere: SphericalSpace,
    shells: list[PivotStats],
    nearest_only: bool,
    block: pa.Table,
) -> pa.Table:
    """Build a probe for each pivot, holding the queries in the block that may have matches there."""
    ids = block["query_id"].to_numpy()
    thresholds = block["floor"].to_numpy()
    queries = sphere.matrix(block["vector"])
    distances = sphere.from_pivots(queries)[:, [shell.pivot for shell in shells]]
    radius = sphere.radius(queries, thresholds)
    nearest = distances.argmin(1) if shells else None
    probes = []
    for i, shell in enumerate(shells):
        within_radius = (
            np.maximum(shell.inner - distances[:, i], distances[:, i] - shell.outer)
            <= radius
        )
        mask = nearest == i if nearest_only else within_radius
        if mask.any():
            shards = (
                [block["block"][0].as_py() % shell.shards]
                if nearest_only
                else list(range(shell.shards))
            )
            probes.append(
                (
                    shell.pivot,
                    shards,
                    *(column[mask].tobytes() for column in (ids, thresholds, queries)),
                )
            )
    field_types = {"pivot": pa.int64(), "shards": pa.list_(pa.int64())}
    field_types |= dict.fromkeys(["query_ids", "floors", "queries"], pa.binary())
    return pa.Table.from_pylist(
        [dict(zip(field_types, probe)) for probe in probes], pa.schema(field_types)
    )


def _search_shards(
    sphere: SphericalSpace, k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield _search_shard(
                sphere, k, skip_own_id, batch.slice(row, 1).to_pylist()[0]
            )


def _search_shard(
    sphere: SphericalSpace, k: int, skip_own_id: bool, probe: dict
) -> pa.RecordBatch:
    """Return each query's top k vectors in one shard, excluding those below its score threshold."""
    query_ids, vec_ids = (
        np.frombuffer(probe[name], np.int64) for name in ("query_ids", "vec_ids")
    )
    queries, vectors = (
        np.frombuffer(probe[name]).reshape(-1, sphere.dimensions)
        for name in ("queries", "vectors")
    )
    thresholds = np.frombuffer(probe["floors"]).copy()
    distances = np.frombuffer(probe["distances"])

    annuli = np.array_split(
        np.arange(len(vec_ids)), min(ANNULI_PER_SHARD, len(vec_ids))
    )
    inner, outer = distances[[(annulus[0], annulus[-1]) for annulus in annuli]].T
    query_distances = sphere.from_pivots(queries, probe["pivot"])[:, None]
    lower_bounds = np.maximum(inner - query_distances, query_distances - outer)

    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)
    for next_annuli, lower_bound in zip(
        np.argsort(lower_bounds).T, np.sort(lower_bounds).T
    ):
        is_active = lower_bound <= sphere.radius(queries, thresholds)
        for annulus_idx in np.unique(next_annuli[is_active]):
            rows = np.flatnonzero(is_active & (next_annuli == annulus_idx))
            ids = vec_ids[annuli[annulus_idx]]
            scores = queries[rows] @ vectors[annuli[annulus_idx]].T
            if skip_own_id:
                scores[query_ids[rows, None] == ids] = -np.inf
            meets_threshold = scores.max(1) >= thresholds[rows]
            rows = rows[meets_threshold]
            scores = np.hstack([best_scores[rows], scores[meets_threshold]])
            ids = np.hstack([best_ids[rows], np.tile(ids, (len(rows), 1))])
            top_k = np.lexsort((ids, -scores))[:, :k]
            best_scores[rows], best_ids[rows] = np.take_along_axis(
                scores, top_k, 1
            ), np.take_along_axis(ids, top_k, 1)
            thresholds[rows] = np.maximum(thresholds[rows], best_scores[rows, -1])

    rows, cols = np.nonzero(
        (best_scores >= thresholds[:, None]) & (best_scores > -np.inf)
    )
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": best_ids[rows, cols],
            "score": best_scores[rows, cols],
        }
    )
