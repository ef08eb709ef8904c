"""Near-duplicate document detection using MinHash LSH, odd sketches and exact verification.

1. Exact duplicates are reduced to one text each, which MinHash bands assign to buckets.
2. Texts that share a bucket get an odd sketch. The XOR of two sketches is a cheap test of whether a
   pair can reach the threshold, and only those candidates are verified on their full shingle sets.
3. Every text is compared with the representatives (leaders) of its buckets. This takes linear time
   and connects near-duplicate clusters of any size.
4. Boilerplate creates oversized buckets of otherwise unrelated texts. Shingle counts prune most of
   these texts, as they have too many unshared shingles to link to any other component.
5. The remaining texts in multi-component buckets are searched exhaustively, tile by tile. Bucket
   sizes are not capped, and pairs exist only within a task.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import materialize
from foldcast.llm.shingles import (
    Shingles,
    compute_num_bands,
    compute_max_sketch_distance,
    sketch_distances,
)
from foldcast.llm.support.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    mix64,
)
from foldcast.llm.support.components import connected_components, with_component
from foldcast.llm.support.tasks import (
    Columns,
    column,
    select_id_and_text,
    map_groups,
    map_slices,
    repartition_small_texts,
)
from foldcast.llm.support.tiles import map_tiles, get_side_indices
from foldcast.operators.lookup import MaterializedLookup

Counts = TypeVar("Counts", np.ndarray, Column)

# Target texts per block of a bucket. A block holds fewer if it would exceed the total byte limit.
BLOCK_TEXTS = 512
BLOCK_BYTES = 4 << 20

# Number of sketches compared with a block at once.
_CHUNK_TEXTS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for deciding whether two texts are near duplicates.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity of the two shingle sets, applied exactly.
        miss_rate: False negative rate for a pair exactly at the threshold, applied separately to
            the LSH bands and the sketch filter. Both rates fall quickly for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.5 <= self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"need a word or more, a threshold from 0.5 to 1 and a chance: {self}"
            )

    @cached_property
    def max_distance(self) -> int:
        """Maximum Hamming distance between the sketches of near duplicates."""
        return compute_max_sketch_distance(self.threshold, self.miss_rate)

    def holds(self, n_shared: Counts, size_sum: Counts) -> Counts:
        """Check the Jaccard threshold, given each pair's intersection size and summed set sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            n_shared * threshold.denominator
            >= (size_sum - n_shared) * threshold.numerator
        )


def near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link near-duplicate texts and find the connected components.

    Returns one row per input row: the id, ``n_shingles`` (its shingle set size), ``component_id``
    (the lowest reachable id) and ``kept`` (whether that is the row's own id).

    Texts are never truncated, and the threshold is inclusive. Null, empty and blank texts have no
    links. A row with a null id has no links or component and is kept. Rows with the same id form
    one node, so duplicate rows get identical results. Other columns are ignored, and empty input
    produces an empty result.
    """
    texts = repartition_small_texts(select_id_and_text(docs, id_col, text_col))
    signatures = materialize(_compute_signatures(texts, resemblance), "signatures")
    valid_rows = signatures.where("id IS NOT NULL AND n_shingles > 0")

    digest_counts = valid_rows.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    )
    canonical_ids = MaterializedLookup.of(
        digest_counts.where("n > 1").drop("n"), ["digest"]
    )
    valid_rows = canonical_ids.join(valid_rows)
    exact_duplicate_edges = valid_rows.where("id != first").select("id", "first")
    deduplicated = valid_rows.where("first IS NULL OR id = first")

    edges = _find_duplicate_edges(deduplicated, texts, resemblance)
    components = connected_components(edges.union(exact_duplicate_edges))
    return with_component(signatures, components, skewed=False).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.expr("id <=> component AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns.

    If several rows share that id, one is kept. Rows with a null id or no words are all kept.
    """
    assignments = near_duplicates(
        select_id_and_text(docs, id_col, text_col), resemblance, "id"
    )
    id_counts = assignments.where("id IS NOT NULL").groupBy("id", "kept").count()
    duplicate_ids = id_counts.where("NOT kept OR count > 1").select(
        F.col("id").alias(id_col), "kept"
    )
    duplicate_ids = MaterializedLookup.of(duplicate_ids, [id_col])
    deduplicated = duplicate_ids.join(docs, "left_anti", skewed=False)

    repeated_ids = MaterializedLookup(
        duplicate_ids.table.where("kept"), [id_col], duplicate_ids.size
    )
    if not repeated_ids.table.isEmpty():
        deduplicated = deduplicated.union(
            repeated_ids.join(docs, "left_semi").dropDuplicates([id_col])
        )
    return deduplicated.select(*map(column, docs.columns))


def _compute_signatures(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    n_bands = compute_num_bands(resemblance.threshold, resemblance.miss_rate)

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles = Shingles(batch["text"], resemblance.shingle_words)
        bands = matrix_to_list_array(shingles.band_keys(n_bands))
        return batch["id"], batch["digest"], shingles.set_sizes(), bands

    with_digest = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    return map_slices(
        with_digest,
        hash_batch,
        "id long, digest binary, n_shingles long, bands array<long>",
    )


def _find_duplicate_edges(
    signatures: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return verified edges that give the same components as comparing all pairs in each bucket."""
    members = signatures.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    # All bands share one random order, so each text is compared with only a few, mostly typical,
    # leaders. In an oversized bucket the shortest text is also a leader, as it is closest to the
    # content that all members share.
    buckets = members.groupBy("bucket").agg(
        F.expr("min_by(id, xxhash64(id)) AS leader"),
        F.expr(
            f"if(count(*) > {BLOCK_TEXTS}, min_by(id, n_shingles), NULL) AS shortest"
        ),
        F.count("*").alias("n"),
    )
    leaders = MaterializedLookup.of(buckets.where("n > 1").drop("n"), ["bucket"])
    members = leaders.join(members.drop("n_shingles")).where("leader IS NOT NULL")
    members = materialize(members, "bucket-members")

    def add_sketches(batch: pa.RecordBatch) -> Columns:
        sketches = Shingles(batch["text"], resemblance.shingle_words).odd_sketches()
        return *batch.columns, matrix_to_list_array(sketches)

    candidate_ids = MaterializedLookup.of(members.select("id").distinct(), ["id"])
    candidates = candidate_ids.join(texts, "left_semi", skewed=False).selectExpr(
        "*", "octet_length(text)"
    )
    candidates = map_slices(
        candidates, add_sketches, "id long, text string, bytes int, sketch array<long>"
    )
    candidates = materialize(candidates, "suspects")

    leader_edges = materialize(
        _find_edges_to_representatives(members, candidates, resemblance), "leader-links"
    )
    components = connected_components(leader_edges)
    members = with_component(members.select("id", "bucket"), components, skewed=False)
    return leader_edges.union(
        _find_cross_component_edges(members, candidates, resemblance)
    )


def _find_edges_to_representatives(
    members: DataFrame, candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    hamming_distance = F.expr(
        "aggregate(zip_with(sketch, leader_sketch, (a, b) -> bit_count(a ^ b)), 0, (a, b) -> a + b)"
    )
    leaders = candidates.selectExpr(
        "id AS leader", "sketch AS leader_sketch", "text AS leader_text"
    )
    # The join on leader is a shuffle join, so Spark can split partitions skewed by a hot key.
    pairs = (
        members.selectExpr("id", "explode(array(leader, shortest)) AS leader")
        .where("id != leader")
        .distinct()
        .join(candidates.select("id", "sketch"), "id")
        .join(leaders, "leader")
        .where(hamming_distance <= resemblance.max_distance)
        .join(candidates.select("id", "text"), "id")
        .select("id", "leader", "text", "leader_text")
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        texts = pa.concat_arrays([batch["text"], batch["leader_text"]])
        (sets, _), n = Shingles(texts, resemblance.shingle_words).sets(), batch.num_rows
        n_shared = [
            len(np.intersect1d(sets[i], sets[n + i], assume_unique=True))
            for i in range(n)
        ]
        is_match = resemblance.holds(
            np.array(n_shared), sets.lengths[:n] + sets.lengths[n:]
        )
        return batch["id"].filter(is_match), batch["leader"].filter(is_match)

    return map_slices(pairs, verify_pairs, "id long, leader long")


def _find_cross_component_edges(
    members: DataFrame, candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Find edges in multi-component buckets, filtering by sketch before joining in the texts."""
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(component, count) AS largest"),
            F.expr(f"sum(count) - max(count) > {BLOCK_TEXTS} AS crowded"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    mixed_buckets = MaterializedLookup.of(mixed_buckets.drop("n"), ["bucket"])
    search_rows = mixed_buckets.join(members).where("largest IS NOT NULL")
    if not mixed_buckets.table.where("crowded").isEmpty():
        isolated = _find_isolated_members(
            search_rows.where("crowded"), candidates, resemblance
        )
        search_rows = isolated.join(search_rows, skewed=False).where(
            "NOT crowded OR loner IS NULL"
        )

    search_rows = search_rows["bucket", "id", "component", "largest"].join(
        candidates.drop("text"), "id"
    )
    unverified = map_tiles(
        materialize(search_rows, "divided-buckets"),
        ["bucket"],
        F.greatest(F.lit(1 / BLOCK_TEXTS), F.col("bytes") / BLOCK_BYTES),
        partial(_select_candidate_rows, resemblance=resemblance),
        "tile long, id long, component long, side int",
        settled=F.expr("component = largest"),
    )
    verify_tile = partial(_verify_tile_candidates, resemblance=resemblance)
    with_texts = unverified.distinct().join(candidates, "id")
    return map_groups(with_texts, ["tile"], verify_tile, "one long, other long")


def _find_isolated_members(
    members: DataFrame, candidates: DataFrame, resemblance: SimilarityConfig
) -> MaterializedLookup:
    """Find members that share too few shingles with all other components combined to match any."""

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        sets = Shingles(batch["text"], resemblance.shingle_words).hash_sets()
        parent_rows = batch.select(["id", "component"]).take(sets.owners())
        return *parent_rows.columns, np.repeat(sets.lengths, sets.lengths), sets.values

    texts = (
        members.select("id", "component")
        .distinct()
        .join(candidates.select("id", "text"), "id")
    )
    shingles = map_slices(
        texts, explode_shingles, "id long, component long, size long, shingle long"
    )
    shingles = materialize(shingles, "crowded-shingles")
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS shared")
    )
    # Upper bound on similarity: the other text has all of the shared shingles and no others.
    n_shared = F.count("shared")
    set_size = F.min("size")
    member_flags = (
        MaterializedLookup.of(shingle_flags.where("shared"), ["shingle"])
        .join(shingles)
        .groupBy("id")
        .agg((~resemblance.holds(n_shared, set_size + n_shared)).alias("loner"))
    )
    return MaterializedLookup.of(member_flags.where("loner"), ["id"])


def _find_candidate_pairs(
    tile: pa.RecordBatch, resemblance: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left and right indices and a mask of cross-component pairs with similar sketches."""
    left, right = get_side_indices(tile)
    sketches = list_array_to_matrix(tile["sketch"])
    components = tile["component"].to_numpy()
    pair_mask = components[left, None] != components[right]
    right_sketches = sketches[right]
    for start in range(0, len(left), _CHUNK_TEXTS):
        chunk = slice(start, start + _CHUNK_TEXTS)
        pair_mask[chunk] &= (
            sketch_distances(sketches[left[chunk]], right_sketches)
            <= resemblance.max_distance
        )
    return left, right, pair_mask


def _select_candidate_rows(
    tile: pa.RecordBatch, resemblance: SimilarityConfig
) -> Columns | None:
    left, right, pair_mask = _find_candidate_pairs(tile, resemblance)
    if not pair_mask.any():
        return None
    rows = np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
    ids, components, side = (
        tile[key].to_numpy()[rows] for key in ("id", "component", "side")
    )
    # The same texts collide in many bands. Keying the tile by their ids deduplicates those tiles.
    key = mix64(mix64(ids).view(np.int64) + side).view(np.int64).sum()
    return np.full(len(rows), key), ids, components, side


def _verify_tile_candidates(
    tile: pa.RecordBatch, resemblance: SimilarityConfig
) -> Columns:
    """Verify a tile's candidate pairs on full shingle sets, skipping pairs already connected."""
    left, right, pair_mask = _find_candidate_pairs(tile, resemblance)
    sets, n_shingles = Shingles(tile["text"], resemblance.shingle_words).sets()
    sizes = sets.lengths
    in_set = np.zeros(n_shingles, bool)
    components = tile["component"].to_numpy()
    merged = components.copy()

    for row, is_candidate in zip(left, pair_mask):
        candidates = right[is_candidate & (merged[right] != merged[row])]
        if len(candidates):
            candidate_sets = sets.take(candidates)
            in_set[sets[row]] = True
            n_shared = candidate_sets.totals(in_set[candidate_sets.values])
            in_set[sets[row]] = False
            matches = candidates[
                resemblance.holds(n_shared, sizes[row] + sizes[candidates])
            ]
            merged[np.isin(merged, merged[matches])] = merged[row]
    return components[merged != components], merged[merged != components]
