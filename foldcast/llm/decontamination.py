"""Detect benchmark items in documents, even when their passages are reordered or interrupted.

Every word n-gram in the benchmark is a seed. Documents are joined with the seeds map-side, so the
corpus is never shuffled. When the matching seeds show that a document could cover enough of an
item, greedy string tiling computes the actual coverage.

A benchmark that is too large for a worker is searched in several passes, each of which materializes
only its matches. Those matches are then joined back to the documents.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import materialize
from foldcast.llm.string_tiling import Tile, find_greedy_tiles
from foldcast.llm.support.arrays import (
    RaggedArray,
    RollingHash,
    lengths_to_bounds,
    concat_ranges,
    mark_run_starts,
)
from foldcast.llm.support.tasks import (
    select_id_and_text,
    map_values,
    repartition_small_texts,
    sanitize_text_column,
    with_struct_fields,
)
from foldcast.llm.support.words import TokenizedTexts
from foldcast.operators.lookup import MaterializedLookup

# Target bytes of text per seed index partition. A partition uses about five times as much memory.
PART_BYTES = 16 << 20

# Number of index partitions broadcast, and held by each worker, in one pass over the corpus.
PARTS_PER_PASS = 4

# Hash prefix bits in the prefilter, which rejects most document n-grams before the binary search.
_FILTER_BITS = 22

_MATCH_SQL = (
    "coverage double, item_id long, n_items long,"
    " tiles array<struct<item_start: long, text_start: long, length: long>>"
)
_TILE = pa.struct(dict.fromkeys(Tile._fields, pa.int64()))
_MATCH = pa.struct(
    {
        "coverage": pa.float64(),
        "item_id": pa.int64(),
        "n_items": pa.int64(),
        "tiles": pa.list_(_TILE),
    }
)
_NO_MATCH = (None, None, 0, [])
_NO_MATCHES_JSON = '[{"n_items": 0, "tiles": []}]'


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        min_match: Minimum number of consecutive words that counts as a match.
        min_coverage: Minimum fraction of the item's words that tiles must cover.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                f"need a word or more, and a share above 0 and up to 1: {self}"
            )


def _hash_seeds(tokens: RaggedArray, ngram_size: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offset in ``tokens.values`` and the hash of each n-gram."""
    counts = np.maximum(tokens.lengths - ngram_size + 1, 0)
    starts = concat_ranges(tokens.bounds[:-1], counts)
    return RaggedArray(starts, lengths_to_bounds(counts)), RollingHash(
        tokens.values
    ).of(starts, starts + ngram_size)


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct keys and the values grouped by key."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(mark_run_starts(keys[order]))
    return keys[order[group_starts]], RaggedArray(
        values[order], np.append(group_starts, len(order))
    )


@dataclass(frozen=True)
class SeedIndex:
    """Benchmark items as word hashes, with an inverted index from each seed to its positions."""

    item_ids: list[int | None]
    items: RaggedArray
    seeds: np.ndarray
    places: RaggedArray
    may_be_seed: np.ndarray
    overlap: OverlapThresholds

    @classmethod
    def of(cls, items: pa.Table, overlap: OverlapThresholds) -> SeedIndex:
        """Build an index from a table with ``id`` and ``text`` columns."""
        items = items.sort_by([("id", "ascending"), ("text", "ascending")])
        tokens = TokenizedTexts.normalized(items["text"].combine_chunks()).hashes()
        starts, hashes = _hash_seeds(tokens, overlap.min_match)
        seeds, positions = _group_by_key(hashes, starts.values)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[hashes >> (64 - _FILTER_BITS)] = True
        return cls(
            items["id"].to_pylist(), tokens, seeds, positions, prefilter, overlap
        )

    def match(self, texts: pa.Array) -> pa.Array:
        """Return each text's number of matching items and its highest-coverage match."""
        tokens = TokenizedTexts.normalized(texts).hashes()
        starts, hashes = _hash_seeds(tokens, self.overlap.min_match)
        is_seed = self.may_be_seed[hashes >> (64 - _FILTER_BITS)]
        seed_indices = np.minimum(
            np.searchsorted(self.seeds, hashes[is_seed]), len(self.seeds) - 1
        )
        confirmed = self.seeds[seed_indices] == hashes[is_seed]
        is_seed[is_seed] = confirmed
        starts = starts.where(is_seed)
        hits = RaggedArray(seed_indices[confirmed], starts.bounds)

        matches = [_NO_MATCH] * len(texts)
        for row in np.flatnonzero(hits.lengths):
            seeds, positions = _group_by_key(
                hits[row], starts[row] - tokens.bounds[row]
            )
            if item_matches := list(self._contained(tokens[row], seeds, positions)):
                coverage, item_idx, tiles = max(
                    item_matches, key=lambda match: match[0]
                )
                matches[row] = (
                    coverage,
                    self.item_ids[item_idx],
                    len(item_matches),
                    sorted(tiles),
                )
        return pa.array(matches, _MATCH)

    def _contained(
        self, text: np.ndarray, seeds: np.ndarray, text_positions: RaggedArray
    ) -> Iterator[tuple[float, int, list[Tile]]]:
        """Tile candidates from a text's distinct ``seeds`` and yield those with enough coverage."""
        postings = self.places.take(seeds)
        ngram_size = self.overlap.min_match
        order = np.argsort(postings.values)
        positions = postings.values[order]
        shared_seeds = postings.owners()[order]
        items = np.searchsorted(self.items.bounds, positions, side="right") - 1
        group_starts = np.flatnonzero(mark_run_starts(items))
        items = items[group_starts]
        shared_seeds = RaggedArray(shared_seeds, np.append(group_starts, len(order)))

        # Tiles consist of shared seeds, so the words they span give an upper bound on coverage.
        max_covered = shared_seeds.totals(
            np.minimum(np.diff(positions, prepend=-ngram_size), ngram_size)
        )
        item_lengths = self.items.bounds[items + 1] - self.items.bounds[items]
        for i in np.flatnonzero(
            max_covered / item_lengths >= self.overlap.min_coverage
        ):
            seed_starts = text_positions.take(np.unique(shared_seeds[i])).values
            tiles = _find_tiles_at_seeds(
                self.items[items[i]], text, seed_starts, ngram_size
            )
            coverage = sum(tile.length for tile in tiles) / item_lengths[i]
            if coverage >= self.overlap.min_coverage:
                yield coverage, items[i], tiles


def _find_tiles_at_seeds(
    item: np.ndarray, text: np.ndarray, seed_starts: np.ndarray, ngram_size: int
) -> list[Tile]:
    """Tile only the passages covered by seeds, so the rest of a long text adds no cost.

    A sentinel token that matches no word separates the passages, so a tile cannot span two.
    """
    covered = np.unique(seed_starts[:, None] + np.arange(ngram_size))
    ends = np.flatnonzero(np.diff(covered) > 1) + 1
    passages = np.insert(text[covered], ends, 0)
    positions = np.insert(covered, ends, -1)
    tiles = find_greedy_tiles(item, passages, ngram_size)
    return [tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles]


@dataclass(frozen=True)
class Benchmark:
    """Deduplicated benchmark items with ``id``, ``text`` and ``part`` (index partition) columns."""

    items: DataFrame
    n_parts: int
    overlap: OverlapThresholds

    @classmethod
    def index(
        cls,
        items: DataFrame,
        overlap: OverlapThresholds = OverlapThresholds(),
        id_col: str = "item_id",
        text_col: str = "text",
    ) -> Benchmark:
        """Hash-partition any number of items into partitions of bounded size.

        Words are lowercased runs of letters and digits. Items are deduplicated by text, keeping
        the lowest id. Null items and items shorter than ``min_match`` never match.
        """
        texts = select_id_and_text(items, id_col, text_col)
        deduplicated = texts.groupBy("text").agg(F.min("id").alias("id"))
        n_bytes = deduplicated.selectExpr(
            "coalesce(sum(octet_length(text) + 8), 1)"
        ).first()[0]
        n_parts = math.ceil(n_bytes / PART_BYTES)
        partitioned = deduplicated.withColumn(
            "part", F.pmod(F.xxhash64("text"), F.lit(n_parts))
        )
        if n_parts > 1:
            partitioned = materialize(
                partitioned, "benchmark-parts", partition_by=["part"]
            )
        return cls(partitioned, n_parts, overlap)

    def find_in(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add benchmark contamination columns, computed from each row's full text.

        ``contaminated`` flags texts that contain any item, and ``n_items`` counts those items.
        ``item_id`` is the item with the highest coverage (lowest id on a tie), along with its
        ``coverage`` and its ``tiles`` in word positions. Clean, null and empty texts have a null
        item and coverage and no tiles. All rows are returned, including duplicates, and existing
        columns with these names are replaced.
        """
        match_col = _unique_column_name()
        return with_struct_fields(
            self._with_findings(docs, text_col, match_col), F.col(match_col)
        ).drop(match_col)

    def drop_from(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Drop rows that contain a benchmark item, leaving the columns unchanged."""
        match_col = _unique_column_name()
        return (
            self._with_findings(docs, text_col, match_col)
            .where(f"{match_col}.n_items = 0")
            .drop(match_col)
        )

    def _with_findings(
        self, docs: DataFrame, text_col: str, match_col: str
    ) -> DataFrame:
        docs = repartition_small_texts(docs)
        text = sanitize_text_column(text_col)
        digest_col = _unique_column_name()
        if self.n_parts <= PARTS_PER_PASS:
            matches = self._matches(self._broadcast_from(0), text)
        else:
            matches_df = self._search_in_passes(docs, text).toDF(digest_col, match_col)
            docs = MaterializedLookup.of(matches_df, [digest_col]).join(
                docs.withColumn(digest_col, F.sha2(text, 256))
            )
            matches_json = F.coalesce(match_col, F.lit(_NO_MATCHES_JSON))
            matches = F.from_json(matches_json, f"array<struct<{_MATCH_SQL}>>")
        return docs.withColumn(
            match_col, F.transform(F.array(matches), _merge_partition_matches)[0]
        ).drop(digest_col)

    def _search_in_passes(self, docs: DataFrame, text: Column) -> DataFrame:
        """Return each contaminated text's digest and its best match per index partition as JSON.

        Duplicate texts produce one row. Matches are stored as a string so that their size counts
        towards the broadcast limit.
        """
        pass_results = []
        for first_part in range(0, self.n_parts, PARTS_PER_PASS):
            parts = self._broadcast_from(first_part)
            matches_df = (
                docs.select(F.sha2(text, 256), self._matches(parts, text))
                .toDF("digest", "matches")
                .selectExpr("digest", "posexplode(matches) AS (part, match)")
                .where("match.n_items > 0")
            )
            pass_results.append(materialize(matches_df.distinct(), "benchmark-matches"))
            for part in parts:
                part.destroy()
        by_digest = reduce(lambda acc, df: acc.union(df), pass_results).groupBy(
            "digest"
        )
        return by_digest.agg(F.to_json(F.collect_list("match")))

    def _broadcast_from(self, first_part: int) -> list[Broadcast[SeedIndex]]:
        """Build and broadcast a seed index for each partition in one pass."""
        part_ids = range(first_part, min(first_part + PARTS_PER_PASS, self.n_parts))
        tables = (
            self.items.where(f"part = {part_id}").toArrow() for part_id in part_ids
        )
        sc = self.items.sparkSession.sparkContext
        return [sc.broadcast(SeedIndex.of(table, self.overlap)) for table in tables]

    def _matches(self, parts: list[Broadcast[SeedIndex]], text: Column) -> Column:
        spark = self.items.sparkSession
        return F.array(
            *(
                map_values(spark, partial(_match_texts, p), _MATCH_SQL, text)
                for p in parts
            )
        )


def _unique_column_name() -> str:
    return f"findings_{uuid.uuid4().hex}"


def _match_texts(part: Broadcast[SeedIndex], texts: pa.Array) -> pa.Array:
    return part.value.match(texts)


def _merge_partition_matches(matches: Column) -> Column:
    def with_sort_key(match: Column) -> Column:
        tiebreaker = F.bitwise_not(match["item_id"]).alias("order")
        return F.struct(
            match["coverage"].alias("coverage"), tiebreaker, match.alias("match")
        )

    best_match = F.array_max(F.transform(matches, with_sort_key))["match"]
    n_items = F.aggregate(
        matches["n_items"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return F.struct(
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *(best_match[name].alias(name) for name in ("item_id", "coverage", "tiles")),
    )
