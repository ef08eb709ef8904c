"""Write a corpus as packed token id matrices that can be memory-mapped for training.

Only documents longer than a row are split, at multiples of the row length, and no tokens are
dropped. Each task packs its partition into size-bounded shards using best-fit bin packing, so the
corpus is never shuffled. Spark commits the segment index last, and it serves as the manifest:
orphaned shards, such as those left by a lost executor, are never read.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldcast.core.storage import join_path, get_qualified_uri
from foldcast.core.tables import write_new_table
from foldcast.llm.best_fit import best_fit_decreasing
from foldcast.llm.support.arrays import (
    RaggedArray,
    lengths_to_bounds,
    concat_ranges,
    mark_run_starts,
)
from foldcast.llm.support.files import (
    content_addressed_name,
    open_stream,
    write_atomically,
    create_task_folder,
)
from foldcast.llm.support.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    slices,
    repartition_small_texts,
)
from foldcast.llm.support.tokens import ENCODE_BYTES, DocumentEncoder

_INDEX_SCHEMA = "id long, start long, length long, doc_tokens long, shard string, row long, offset long"

# Maximum number of segments whose token ids are read at a time.
_READ_SEGMENTS = 1024


@dataclass(frozen=True)
class TokenShard:
    """Packed token sequences. Each attribute is stored as ``<shard>.<attribute>.npy``.

    Attributes:
        ids: The token id matrix, with right-padded rows.
        lengths: The number of tokens in each row, excluding padding.
        cu_seqlens: Cumulative segment lengths in row-major order, starting at 0 and excluding
            padding, as expected by variable-length attention kernels.
        resets: A mask of segment starts with one bit per cell, bit-packed by row.
    """

    ids: np.ndarray
    lengths: np.ndarray
    cu_seqlens: np.ndarray
    resets: np.ndarray

    @classmethod
    def load(cls, folder_uri: str, name: str) -> TokenShard:
        """Read a shard. Local files can also be opened with ``numpy.load(..., mmap_mode="r")``."""
        arrays = []
        for field in fields(cls):
            with open_stream(
                join_path(folder_uri, f"{name}.{field.name}.npy")
            ) as stream:
                arrays.append(np.lib.format.read_array(stream))
        return cls(*arrays)

    def save(self, folder_uri: str) -> str:
        """Write the shard and return its content-addressed name."""
        name = content_addressed_name(
            self.ids.data, self.lengths.data, self.cu_seqlens.data
        )
        for field in fields(self):
            buffer = io.BytesIO()
            np.save(buffer, getattr(self, field.name))
            write_atomically(
                join_path(folder_uri, f"{name}.{field.name}.npy"), buffer.getbuffer()
            )
        return name

    def position_ids(self, rows: slice = slice(None)) -> np.ndarray:
        """Return each token's position in its segment, and 0 for padding."""
        offsets = np.arange(self.ids.shape[1])
        segment_starts = (
            np.unpackbits(self.resets[rows], axis=1, count=len(offsets)) * offsets
        )
        return (offsets - np.maximum.accumulate(segment_starts, axis=1)) * (
            offsets < self.lengths[rows, None]
        )


def write_token_shards(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    seq_len: int = 2048,
    shard_tokens: int = 8 << 20,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the shards to ``<folder>/shards`` and their index to ``<folder>/index``.

    A shard is flushed after the first slice of documents that brings it to ``shard_tokens``. The
    write fails if the folder already contains an index.

    Returns the index, with one row per segment: the document id, ``start`` (token offset within the
    document), ``length``, ``doc_tokens``, ``shard``, ``row`` and ``offset``. A null text is treated
    as empty and produces only the end-of-document token. Duplicate rows and rows with a null id are
    packed as usual. Other columns are ignored. Empty input produces an empty index and no shards.
    """
    if seq_len < 1 or not 0 <= pad_id <= np.iinfo(encoder.dtype).max:
        raise ValueError(
            "rows need a token or more, and the padding id must fit the ids' type"
        )
    shards_uri = create_task_folder(docs.sparkSession, join_path(folder, "shards"))

    def write_partition(batches: Batches) -> Iterator[Columns]:
        for doc_ids, tokens in _iter_shard_contents(batches, encoder, shard_tokens):
            n_segments = -(-tokens.lengths // seq_len)
            doc_indices = np.repeat(np.arange(len(tokens)), n_segments)
            starts = concat_ranges(np.zeros_like(n_segments), n_segments) * seq_len
            segment_bounds = np.append(
                tokens.bounds[doc_indices] + starts, tokens.bounds[-1]
            )
            segments = RaggedArray(tokens.values, segment_bounds)

            rows, offsets = best_fit_decreasing(segments.lengths, seq_len)
            shard_name = _build_shard(segments, rows, offsets, seq_len, pad_id).save(
                shards_uri
            )
            token_counts = segments.lengths, tokens.lengths[doc_indices]
            yield doc_ids.take(doc_indices), starts, *token_counts, [shard_name] * len(
                rows
            ), rows, offsets

    index_df = map_batches(
        repartition_small_texts(select_id_and_text(docs, id_col, text_col)),
        write_partition,
        _INDEX_SCHEMA,
    )
    return write_new_table(
        index_df.withColumnRenamed("id", id_col), join_path(folder, "index")
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index with each segment's token ``ids`` (little-endian uint32) from the shards."""
    index_df = spark.read.parquet(join_path(folder, "index"))
    shards_uri = get_qualified_uri(spark, join_path(folder, "shards"))

    def read_partition(batches: Batches) -> Iterator[Columns]:
        cached_name, matrix = None, None
        for batch in batches:
            shard_names = batch["shard"].to_numpy(zero_copy_only=False)
            is_chunk_start = mark_run_starts(shard_names) | (
                np.arange(len(shard_names)) % _READ_SEGMENTS == 0
            )
            for start, end in pairwise(
                [*np.flatnonzero(is_chunk_start), len(shard_names)]
            ):
                if shard_names[start] != cached_name:
                    cached_name = shard_names[start]
                    matrix = TokenShard.load(shards_uri, shard_names[start]).ids
                chunk = batch[start:end]
                rows, offsets, lengths = (
                    chunk[c].to_numpy() for c in ("row", "offset", "length")
                )
                token_ids = matrix.take(
                    concat_ranges(rows * matrix.shape[1] + offsets, lengths)
                )
                yield *chunk.columns, RaggedArray(
                    token_ids.astype("<u4"), lengths_to_bounds(lengths)
                ).to_bytes()

    return map_batches(index_df, read_partition, f"{_INDEX_SCHEMA}, ids binary").toDF(
        *index_df.columns, "ids"
    )


def _iter_shard_contents(
    batches: Batches, encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield document ids and their tokens, one shard at a time."""
    chunks = slices(batches, min(ENCODE_BYTES, shard_tokens))
    while True:
        doc_ids, encoded, n_tokens = [], [], 0
        while n_tokens < shard_tokens and (chunk := next(chunks, None)) is not None:
            doc_ids.append(chunk["id"])
            encoded.append(encoder.encode(chunk["text"]))
            n_tokens += len(encoded[-1].values)
        if not doc_ids:
            return
        values = np.concatenate([tokens.values for tokens in encoded])
        lengths = np.concatenate([tokens.lengths for tokens in encoded])
        encoded.clear()
        yield pa.concat_arrays(doc_ids), RaggedArray(values, lengths_to_bounds(lengths))


def _build_shard(
    segments: RaggedArray,
    rows: np.ndarray,
    offsets: np.ndarray,
    seq_len: int,
    pad_id: int,
) -> TokenShard:
    segment_lengths = segments.lengths
    ids = np.full((rows.max() + 1, seq_len), pad_id, segments.values.dtype)
    for segment_index, (row, offset, length) in enumerate(
        zip(rows, offsets, segment_lengths)
    ):
        ids[row, offset : offset + length] = segments[segment_index]
    resets = np.zeros(ids.shape, bool)
    resets[rows, offsets] = True
    return TokenShard(
        ids=ids,
        lengths=np.bincount(rows, segment_lengths).astype("<i4"),
        cu_seqlens=lengths_to_bounds(
            segment_lengths[np.lexsort((offsets, rows))]
        ).astype("<i4"),
        resets=np.packbits(resets, axis=1),
    )
