"""Exact similarity self-join of documents under the Jaccard distance metric.

Pivots partition the space into Voronoi regions. Each document is assigned to its own region and
replicated to those within the join radius, so every matching pair shares a region. Regions that fit
in one task are joined locally, and larger ones are partitioned again.

Unrelated documents are all at a distance of almost 1, so a document is a useful pivot only among
similar documents. The join therefore uses three kinds of pivot in sequence:

1. Single-shingle sets (prefix filtering). A document is equidistant from all its shingles, with
   ties broken by the smallest code. Reaching a later shingle's region requires dropping all earlier
   shingles, which bounds the prefix. This step shuffles only ids and prunes most documents.
2. The same for members of oversized regions, with ties broken by the shingle that is rarest among
   them. This removes the skew caused by boilerplate.
3. Central documents of each region that is still oversized, applied recursively, with replication
   bounded by the triangle inequality. Regions that no pivot can split are compared in tiles, one
   distance ring at a time.

Identical sets are deduplicated before the join. Shingles are compared by a 57-bit hash and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from barlab.llm.batches import Batches, groups, lengths_to_offsets, split_batches
from barlab.llm.columns import evaluate_once, text_key
from barlab.llm.shingles import (
    PIVOT_RADIUS,
    IndexPairs,
    ShingleSets,
    SimilarityConfig,
    find_pairs_between,
    find_pairs_within,
    build_shingle_sets,
    build_spanning_forest,
)
from barlab.scaling.graphs import find_connected_components
from barlab.scaling.ranking import get_first_per_group, get_top_n_per_group
from barlab.scaling.skew import broadcast_if_small, compare_in_tiles
from barlab.sources.scratch import Hold, stage, staging

# Documents compared at once per task. A long document counts once per _SHINGLES_PER_DOC shingles.
REGION_DOCS, _SHINGLES_PER_DOC = 256, 4096

# Pivots per region, and the maximum fraction of its parent's load at which a subregion is split again.
_PIVOTS, _PROGRESS = 8, 0.75

# The initial prefix is extended by one shingle per this many. Matching documents then share that
# many extra regions, so each can skip the same number of its largest regions.
_SPARE_EVERY = 20

_EDGE_SCHEMA = "node long, other long"


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    region_docs: int = REGION_DOCS,
) -> DataFrame:
    """Return all similar pairs as ``doc_id``, a smaller ``other_id`` and ``is_copy``.

    Among documents with identical shingle sets, the smallest id is canonical and the others are
    paired only with it, as copies. Every match between distinct sets is listed once, so a large
    group of near-duplicates produces many rows. :func:`find_similar_groups` avoids this, and
    documents how nulls and duplicate ids are handled.
    """
    with staging(docs.sparkSession, "jaccard") as materialize:
        _, edges = _SimilarityJoin(similarity, region_docs, every_pair=True).run(
            docs, materialize
        )
        pair_columns = greatest("node", "other").alias("doc_id"), least(
            "node", "other"
        ).alias("other_id")
        return stage(
            edges.groupBy(*pair_columns).agg(F.max("is_copy").alias("is_copy")), "pairs"
        )


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    region_docs: int = REGION_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    Texts that are null or have no words match nothing. Rows that share an id are treated as one
    document with the matches of all its texts. Rows with a null id are excluded from matching and
    get a null component.
    """
    with staging(docs.sparkSession, "jaccard") as materialize:
        signatures, edges = _SimilarityJoin(
            similarity, region_docs, every_pair=False
        ).run(docs, materialize)
        roots = find_connected_components(edges).withColumnRenamed("node", "doc_id")
        component_id = coalesce("root", "doc_id").alias("component_id")
        with_roots = signatures.join(roots, "doc_id", "left")
        return stage(
            with_roots.select("doc_id", "text_key", "n_shingles", component_id),
            "components",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each :func:`find_similar_groups` group.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    components = find_similar_groups(docs, similarity).dropna(subset="doc_id")
    id_counts = components.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("first")
    ).count()
    duplicates = stage(id_counts.where("not first or count > 1"), "duplicates")
    duplicates = broadcast_if_small(duplicates.select("doc_id", "first"))
    same_id = docs["doc_id"] == duplicates["doc_id"]
    repeated_canonical_ids = duplicates.where("first")
    unique_docs = docs.join(duplicates, same_id, "left_anti")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    tied_docs = docs.join(repeated_canonical_ids, same_id, "left_semi")
    tied_docs = tied_docs.select("doc_id", struct("*").alias("row"))
    return unique_docs.union(
        get_first_per_group(tied_docs, ["doc_id"], [to_json("row")]).select("row.*")
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """A similarity self-join. Without ``every_pair``, it emits just enough edges to connect groups."""

    similarity: SimilarityConfig
    region_docs: int
    every_pair: bool

    def run(self, docs: DataFrame, materialize: Hold) -> tuple[DataFrame, DataFrame]:
        """Return a signature per input row, and the edges as ``node``, ``other`` and ``is_copy``."""
        texts = docs.select(col("doc_id").cast("long"), text_key(), "text")
        signatures = materialize(
            self._windows(self._sets(texts), _SPARE_EVERY).drop("shingles")
        )
        valid_docs = signatures.where(isnotnull("doc_id") & (col("n_shingles") > 0))
        distinct_docs = materialize(
            get_first_per_group(valid_docs, ["fingerprint"], ["doc_id", "text_key"])
        )
        canonical_ids = distinct_docs.select(
            "fingerprint", col("doc_id").alias("other")
        )
        duplicate_edges = valid_docs.join(canonical_ids, "fingerprint").select(
            col("doc_id").alias("node"), "other"
        )

        members = self._shingle_regions(distinct_docs, materialize)
        candidate_keys = materialize(
            distinct_docs.join(members, "doc_id", "left_semi").select(
                "doc_id", "text_key"
            )
        )
        candidates = texts.join(
            broadcast_if_small(candidate_keys), candidate_keys.columns, "left_semi"
        )
        shingle_sets = materialize(
            get_first_per_group(self._sets(candidates), ["fingerprint"], ["doc_id"])
        )
        edges = reduce(DataFrame.union, self._links(shingle_sets, members, materialize))
        edges = edges.withColumn("is_copy", lit(False)).union(
            duplicate_edges.select("*", lit(True))
        )
        return signatures, edges.where(col("node") != col("other"))

    def _sets(self, texts: DataFrame) -> DataFrame:
        schema = "doc_id long, text_key long, fingerprint binary, shingles array<long>"
        shingle_sets = texts.mapInArrow(
            partial(_shingle_batches, self.similarity.shingle_words), schema
        )
        return shingle_sets.withColumn("n_shingles", F.size("shingles").cast("long"))

    def _windows(self, shingle_sets: DataFrame, spare_every: int) -> DataFrame:
        """Add each set's prefix as ``pivots``. Any match shares at least ``spare + 1`` of them."""
        numerator, denominator = self.similarity.ratio
        size = col("n_shingles")
        min_overlap = ceil(size * numerator / denominator)
        prefix_length = size - min_overlap + ceil(size / spare_every)
        return shingle_sets.withColumns(
            {
                "pivots": F.slice("shingles", 1, prefix_length.cast("int")),
                "spare": ceil(min_overlap / spare_every) - 1,
            }
        )

    def _shingle_regions(self, prefixes: DataFrame, materialize: Hold) -> DataFrame:
        """Return ``region``, ``doc_id`` and ``centrality`` for members of multi-document regions.

        Near-duplicates share most of their regions, so regions with the same minimum document id
        are merged to compare each pair roughly once. ``load`` is the size of the merged region.
        """
        postings = prefixes.select(
            "doc_id", "n_shingles", "spare", explode("pivots").alias("pivot")
        )
        pivot_counts = postings.groupBy("pivot").agg(
            count("*").alias("crowd"), F.min("doc_id").alias("region")
        )
        doc_window = Window.partitionBy("doc_id")
        # Centrality decreases as a set diverges from the mean of its largest pivot group.
        centrality = 2 * F.sum("crowd").over(doc_window) - F.max(
            col("crowd") * col("n_shingles")
        ).over(doc_window)
        frequency_rank = row_number().over(
            doc_window.orderBy(desc("crowd"), desc("pivot"))
        )
        members = materialize(
            postings.join(materialize(pivot_counts.where("crowd > 1")), "pivot")
            .withColumns({"centrality": centrality, "crowding": frequency_rank})
            .where("crowding > spare")
            .groupBy("region", "doc_id")
            .agg(
                F.max("centrality").alias("centrality"),
                F.max("n_shingles").alias("n_shingles"),
            )
        )
        return materialize(_with_region_load(members, materialize).drop("n_shingles"))

    def _links(
        self, shingle_sets: DataFrame, members: DataFrame, materialize: Hold
    ) -> Iterator[DataFrame]:
        """Yield edges by joining regions that fit in one task and repeatedly splitting the rest."""

        def join_shingle_sets(
            selected_members: DataFrame, how: str = "inner"
        ) -> DataFrame:
            return shingle_sets.join(
                broadcast_if_small(selected_members), "doc_id", how
            )

        fits_in_task = col("load") <= self.region_docs
        yield self._join_each(join_shingle_sets(members.where(fits_in_task)))
        if members.where(~fits_in_task).isEmpty():
            return
        remaining_sets = materialize(
            join_shingle_sets(members.where(~fits_in_task), "left_semi")
        )
        members = self._shingle_regions(self._windows(remaining_sets, 1), materialize)
        yield self._join_each(join_shingle_sets(members.where(fits_in_task)))

        oversized_regions = join_shingle_sets(members.where(~fits_in_task))
        while not oversized_regions.isEmpty():
            subregions = _with_region_load(
                materialize(self._voronoi_regions(oversized_regions, materialize)),
                materialize,
            )
            has_shrunk = col("load") <= _PROGRESS * col("parent_load")
            yield self._join_each(subregions.where(fits_in_task))
            yield self._join_rings(
                materialize(subregions.where(~fits_in_task & ~has_shrunk))
            )
            oversized_regions = subregions.where(~fits_in_task & has_shrunk)

    def _voronoi_regions(self, members: DataFrame, materialize: Hold) -> DataFrame:
        """Split each region into one subregion per pivot, plus one for outliers far from all pivots.

        If a document belongs to a pivot, any match is at most two join radii farther from that
        pivot than from its own nearest pivot, and at most one join radius beyond ``PIVOT_RADIUS``.
        """
        order = [desc("centrality"), xxhash64("region", "shingles")]
        pivot = struct("position", "doc_id", "shingles")
        pivot_candidates = get_top_n_per_group(
            members, ["region"], order, _PIVOTS
        ).groupBy("region")
        pivots = pivot_candidates.agg(
            evaluate_once(sort_array(collect_list(pivot)), _prune_nearby_pivots).alias(
                "pivots"
            )
        )

        def compare_to_pivot(pivot: Column) -> Column:
            intersection_size, total_size = _overlap_sizes(
                col("shingles"), pivot["shingles"]
            )
            return struct(
                _jaccard_distance(intersection_size, total_size).alias("distance"),
                pivot["position"].alias("position"),
                when(
                    self.similarity.links(intersection_size, total_size),
                    pivot["doc_id"],
                ).alias("linked_to"),
            )

        def assign_subregions(pivot_distances: Column) -> Column:
            min_distance = array_min(pivot_distances["distance"])
            radius = self.similarity.radius
            threshold = least(min_distance + 2 * radius, lit(PIVOT_RADIUS + radius))
            nearby_pivots = F.filter(
                pivot_distances, lambda pivot: pivot["distance"] <= threshold
            )
            outlier_region = pivot_distances[0].withField("position", lit(0))
            return when(
                min_distance > PIVOT_RADIUS, array_append(nearby_pivots, outlier_region)
            ).otherwise(nearby_pivots)

        subregion = explode(
            evaluate_once(transform("pivots", compare_to_pivot), assign_subregions)
        )
        return (
            members.join(materialize(pivots), "region")
            .withColumn("part", subregion)
            .select(
                xxhash64("region", "part.position").alias("region"),
                col("load").alias("parent_load"),
                *["doc_id", "shingles", "n_shingles", "centrality"],
                *["part.distance", "part.linked_to"],
            )
        )

    def _join_each(self, members: DataFrame) -> DataFrame:
        """Self-join each region within a single task."""

        def join_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for _, region_batches in groups(batches, "region"):
                region = pa.concat_batches(list(region_batches))
                ids = region["doc_id"].to_numpy()
                shingle_sets = region["shingles"].to_numpy(zero_copy_only=False)
                left_indices, right_indices = find_pairs_within(
                    shingle_sets, self.similarity
                )
                yield pa.record_batch(
                    list(self._report(ids[left_indices], ids[right_indices])),
                    ["node", "other"],
                )

        regions = members.select("region", "doc_id", "shingles").repartition("region")
        return regions.sortWithinPartitions("region").mapInArrow(
            join_partition, _EDGE_SCHEMA
        )

    def _join_rings(self, members: DataFrame) -> DataFrame:
        """Join dense regions by bucketing them into rings around the pivot, one join radius wide.

        Matches can only occur within a ring or between adjacent rings. The innermost ring holds the
        pivot's own matches. These are already connected through the pivot, so they are compared
        with each other only if ``every_pair`` is set.
        """

        def join_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            left_indices, right_indices = find_pairs_between(
                list(left.shingles), list(right.shingles), self.similarity
            )
            edges = self._report(
                left.doc_id.to_numpy()[left_indices],
                right.doc_id.to_numpy()[right_indices],
            )
            return pd.DataFrame(dict(zip(["node", "other"], edges)))

        matches_pivot = isnotnull("linked_to")
        outer_ring = greatest(floor(col("distance") / self.similarity.radius), lit(1))
        ring = when(matches_pivot, 0).otherwise(outer_ring).alias("ring")
        rings = members.select("region", ring, "doc_id", "shingles")
        replicated_rings = rings.withColumn(
            "ring", explode(array("ring", col("ring") + 1))
        )
        needs_comparison = col("ring") >= (0 if self.every_pair else 1)
        tile_edges = compare_in_tiles(
            rings.where(needs_comparison),
            replicated_rings.where(needs_comparison),
            ["region", "ring"],
            self.region_docs,
            join_tile,
            _EDGE_SCHEMA,
            item="shingles",
        )
        return tile_edges.union(
            members.where(matches_pivot).select("doc_id", "linked_to")
        )

    def _report(self, left_ids: np.ndarray, right_ids: np.ndarray) -> IndexPairs:
        if not self.every_pair:
            left_ids, right_ids = build_spanning_forest(left_ids, right_ids)
        return left_ids[left_ids != right_ids], right_ids[left_ids != right_ids]


def _shingle_batches(size: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets: ShingleSets = build_shingle_sets(batch["text"], size)
        offsets = lengths_to_offsets([len(codes) for codes in shingle_sets])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "fingerprint": [
                    xxhash.xxh3_128_digest(codes.tobytes()) for codes in shingle_sets
                ],
                "shingles": pa.ListArray.from_arrays(
                    offsets, np.concatenate(shingle_sets)
                ),
            }
        )


def _with_region_load(members: DataFrame, materialize: Hold) -> DataFrame:
    """Add each region's ``load`` to the materialised ``members``, dropping single-member regions."""
    load = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_DOC))
    region_loads = members.groupBy("region").agg(
        load.alias("load"), count("*").alias("members")
    )
    return members.join(
        materialize(region_loads.where("members > 1").drop("members")), "region"
    )


def _overlap_sizes(left: Column, right: Column) -> tuple[Column, Column]:
    """Return the intersection size of two sets and the sum of their sizes."""
    return F.size(array_intersect(left, right)).cast("long"), F.size(left) + F.size(
        right
    )


def _jaccard_distance(intersection_size: Column, total_size: Column) -> Column:
    return 1 - intersection_size / (total_size - intersection_size)


def _prune_nearby_pivots(pivots: Column) -> Column:
    """Drop pivots within ``PIVOT_RADIUS`` of an earlier one, as they would cover the same documents."""

    def is_far_from_earlier_pivots(pivot: Column, index: Column) -> Column:
        return forall(
            F.slice(pivots, 1, index),
            lambda earlier: _jaccard_distance(
                *_overlap_sizes(pivot["shingles"], earlier["shingles"])
            )
            > PIVOT_RADIUS,
        )

    return F.filter(pivots, is_far_from_earlier_pivots)
