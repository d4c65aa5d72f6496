"""Approximate maximum inner product search over balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Centroids of equal-sized clusters form an in-memory
graph. Each vector is assigned to its cluster's posting list and, near a boundary, replicated to
neighbouring lists. A query searches the graph and probes the lists whose centroids are not much
farther than the nearest one. An extra dimension gives all vectors the same norm, so the nearest
neighbour has the largest inner product. Queries and lists are compared in tiles of bounded size,
regardless of skew.

Input DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if
its id or vector is null, or if the vector is zero, has a null or non-finite component, or does not
have the indexed vectors' most common dimension. Duplicate ids are deduplicated by highest score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    sqrt,
    xxhash64,
)

from barlab.llm.batches import Batches, lengths_to_offsets, split_batches
from barlab.llm.centroids import CentroidGraph
from barlab.scaling.ranking import get_top_n_per_group
from barlab.scaling.skew import compare_in_tiles
from barlab.sources.scratch import stage, staging

# Number of rows on each side (queries and vectors) of a tile.
TILE_ROWS = 1024

# Lists probed per query in the first pass. Their results set the score threshold for the rest.
_FIRST_LISTS = 8

# Minimum number of sampled vectors per centroid.
_POINTS_PER_CENTROID = 16

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors, staged with their posting list ids (``lists``), and the centroid graph."""

    vectors: DataFrame
    graph: CentroidGraph

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.graph.centroids.shape[1] - 1


def build_index(
    vectors: DataFrame,
    replicas: int = 3,
    closure: float = 1.1,
    sample_values: int = 1 << 23,
) -> VectorIndex:
    """Index all n valid vectors into about sqrt(n) posting lists.

    Centroids are fitted on the driver from a sample of at most ``sample_values`` scalars. A vector is
    assigned to up to ``replicas`` lists whose centroids are at most ``closure`` times as far as its own.
    """
    by_dimension = _filter_valid_vectors(vectors).groupBy(
        F.size("embedding").alias("width")
    )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    dimension_stats = by_dimension.agg(
        F.count("*").alias("rows"), sqrt(F.max(squared_norm))
    )
    dimension, num_vectors, max_norm = dimension_stats.orderBy(
        desc("rows"), "width"
    ).first() or (1, 0, 1.0)
    vectors = _filter_valid_vectors(vectors).where(F.size("embedding") == dimension)

    sampled_rows = _sample_by_hash(
        vectors, max(1, sample_values // dimension), num_vectors
    )
    sample = (
        _augment_to_unit_norm(_to_matrix(sampled_rows["embedding"]), max_norm)
        if num_vectors
        else np.ones((1, 2), np.float32)
    )
    num_lists = min(math.isqrt(num_vectors), len(sample) // _POINTS_PER_CENTROID)
    graph = CentroidGraph.fit(sample, max(num_lists, 1))

    @arrow_udf("array<long>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        list_ids, is_assigned = graph.assign(
            _augment_to_unit_norm(_to_matrix(embeddings), max_norm), replicas, closure
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_assigned.sum(axis=1)), list_ids[is_assigned]
        )

    return VectorIndex(
        stage(vectors.withColumn("lists", assign_lists("embedding")), "index"), graph
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    recall: float = 0.96,
    trials: int = 256,
) -> DataFrame:
    """Return the top ``count`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact double-precision inner products, ties are broken by the smaller id, and a query
    never matches its own id. The beam width and the distance ratio for pruning lists are calibrated
    so that a sample of ``trials`` queries reaches ``recall`` against a brute-force scan.
    """
    queries = _filter_valid_vectors(queries).where(F.size("embedding") == index.width)
    graph, (beam, max_ratio) = index.graph, _calibrate_search(
        index, _sample_by_hash(queries, trials), count, recall
    )

    @arrow_udf("array<long>")
    def select_probe_lists(embeddings: pa.Array) -> pa.Array:
        list_ids, ratios = _probe_lists(graph, _to_matrix(embeddings), beam)
        should_probe = ratios <= max_ratio
        return pa.ListArray.from_arrays(
            lengths_to_offsets(should_probe.sum(axis=1)), list_ids[should_probe]
        )

    postings = index.vectors.select(
        "vec_id", "embedding", explode("lists").alias("list")
    )

    def scan_lists(query_df: DataFrame, start: int, num_lists: int) -> DataFrame:
        list_id = explode(F.slice("lists", start + 1, num_lists)).alias("list")
        probes = query_df.select("vec_id", "embedding", "floor", list_id)
        score_tile = partial(_top_matches_in_tile, count)
        return compare_in_tiles(
            probes, postings, ["list"], TILE_ROWS, score_tile, _MATCH_SCHEMA, "vec_id"
        )

    with staging(queries.sparkSession, "search") as materialize:
        queries = materialize(
            queries.withColumn("lists", select_probe_lists("embedding"))
        )
        initial_queries = queries.withColumn("floor", lit(None).cast("double"))
        initial_matches = materialize(
            _rank_top_matches(scan_lists(initial_queries, 0, _FIRST_LISTS), count)
        )
        thresholds = initial_matches.where(col("rank") == count).selectExpr(
            "query_id vec_id", "score floor"
        )
        remaining_matches = scan_lists(
            materialize(queries.join(thresholds, "vec_id", "left")), _FIRST_LISTS, beam
        )
        return stage(
            _rank_top_matches(
                initial_matches.drop("rank").union(remaining_matches), count
            ),
            "neighbours",
        )


def _calibrate_search(
    index: VectorIndex, trials: pa.Table, count: int, recall: float
) -> tuple[int, float]:
    """Find the smallest beam width, then pruning ratio, giving each half the allowed recall loss."""
    if not trials.num_rows:
        return _FIRST_LISTS, math.inf
    trial_queries = trials.to_pandas().drop_duplicates("vec_id").assign(floor=np.nan)

    def scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            top_matches = _top_matches_in_tile(count, trial_queries, batch.to_pandas())
            yield pa.RecordBatch.from_pandas(top_matches, preserve_index=False)

    # At most ``count`` rows per trial query, which bounds both the broadcast and the collect.
    ground_truth = broadcast(
        _rank_top_matches(
            index.vectors.drop("lists").mapInArrow(scan_batches, _MATCH_SCHEMA), count
        )
    )
    postings = index.vectors.join(ground_truth, "vec_id").select(
        "query_id", "vec_id", explode("lists")
    )
    postings = postings.distinct().toArrow().to_pandas()
    query_indices = pd.Index(trial_queries.vec_id).get_indexer(postings.query_id)

    beam = _FIRST_LISTS
    while len(postings):
        list_ids, ratios = _probe_lists(
            index.graph, np.stack(trial_queries.embedding).astype(np.float64), beam
        )
        hit_ratios = np.where(
            list_ids[query_indices] == postings[["col"]].to_numpy(),
            ratios[query_indices],
            np.inf,
        )
        required_ratios = (
            postings.assign(at=hit_ratios.min(axis=1))
            .groupby(["query_id", "vec_id"])["at"]
            .min()
        )
        if np.isfinite(required_ratios).mean() >= (1 + recall) / 2:
            return beam, float(np.quantile(required_ratios, recall, method="higher"))
        beam += beam // 4
    return beam, math.inf


def _probe_lists(
    graph: CentroidGraph, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's candidate lists and their centroid distances relative to the nearest."""
    list_ids, distances = graph.search(
        _augment_to_unit_norm(queries, np.linalg.norm(queries, axis=1)[:, None]), beam
    )
    ratios = distances / np.maximum(distances[:, :1], 1e-6)
    ratios[:, :_FIRST_LISTS] = 0
    return list_ids, ratios


def _top_matches_in_tile(
    count: int, queries: pd.DataFrame, vectors: pd.DataFrame
) -> pd.DataFrame:
    """Return each query's top matches in a tile that meet its score threshold, ``floor``.

    Rounding in a matrix product depends on position, so it is only used to select candidates. These
    are rescored one dimension at a time, so identical vectors get identical scores in every tile.
    """
    query_matrix, vector_matrix = (
        np.stack(pdf.embedding).astype(np.float64) for pdf in (queries, vectors)
    )
    query_ids = queries.vec_id.to_numpy()
    vector_ids = vectors.vec_id.to_numpy()
    approx_scores = np.where(
        query_ids[:, None] == vector_ids, -np.inf, query_matrix @ vector_matrix.T
    )
    scores_by_id = approx_scores[:, np.unique(vector_ids, return_index=True)[1]]
    kth_score = (
        np.partition(scores_by_id, -count, axis=1)[:, -count]
        if scores_by_id.shape[1] >= count
        else -np.inf
    )
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(vector_matrix, axis=1).max()
    )
    rows, columns = np.nonzero(
        approx_scores
        > (np.fmax(kth_score, queries.floor.to_numpy()) - tolerance)[:, None]
    )

    scores = np.zeros(len(rows))
    for query_values, vector_values in zip(query_matrix.T, vector_matrix.T):
        scores += query_values[rows] * vector_values[columns]
    matches = pd.DataFrame(
        {"query_id": query_ids[rows], "vec_id": vector_ids[columns], "score": scores}
    )
    matches = matches.iloc[np.lexsort([vector_ids[columns], -scores])]
    return (
        matches.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(count)
    )


def _rank_top_matches(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_matches = get_top_n_per_group(
        deduplicated, ["query_id"], [desc("score"), "vec_id"], count
    )
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return vectors.select(col("vec_id").cast("long"), "embedding").where(is_valid)


def _sample_by_hash(vectors: DataFrame, size: int, rows: int = 0) -> pa.Table:
    """Collect the ``size`` lowest-hash rows, prefiltering if the total count ``rows`` is known."""
    normalized_hash = xxhash64("vec_id", "embedding") / 2.0**64 + 0.5
    candidates = (
        vectors.where(normalized_hash <= (1.2 * size + 100) / rows) if rows else vectors
    )
    return candidates.orderBy(normalized_hash).limit(size).toArrow().combine_chunks()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(np.float64).reshape(len(embeddings), -1)


def _augment_to_unit_norm(
    vectors: np.ndarray, length: float | np.ndarray
) -> np.ndarray:
    """Divide by ``length``, an upper bound on the norm, and append a dimension to reach unit norm."""
    scaled = vectors / length
    extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, extra_component]).astype(np.float32)
