"""Sequence packing with a target source mixture in every window, using deficit round-robin.

Each source is a queue of documents in pseudo-random order, and each window is one round. In turn,
each queue is credited its share of the remaining capacity, emits that many tokens rounded down,
and carries the unused credit forward as its deficit. The last queue gets all remaining capacity,
so every window except the final one is full.

Deficits are cumulative, so the number of tokens a queue has emitted depends only on the number of
rounds. A task can therefore start at any window with exactly the deficits a sequential packer
would have, and the result is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import materialize
from foldcast.functions.expressions import array_literal
from foldcast.llm.support.arrays import RaggedArray, lengths_to_bounds, concat_ranges
from foldcast.llm.support.offsets import with_offsets
from foldcast.llm.support.tasks import (
    Columns,
    column,
    map_slices,
    repartition_small_texts,
    sanitize_text_column,
)
from foldcast.llm.support.tokens import ENCODE_BYTES, DocumentEncoder

# Sources below this share of the tokens go into one shared queue, which gets at least this share
# of a window. This keeps their chunks long enough to be readable and bounds the number of queues.
MIN_SHARE = Fraction(1, 128)

# Shares are fixed-point multiples of 2 ** -30, so every machine computes the same deficits.
_SHARE_BITS = 30

_CHUNKS_SCHEMA = (
    "id long, source string, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A closed-form deficit round-robin schedule.

    Attributes:
        totals: Token count of each queue, in service order.
        shares: Each queue's share of the capacity left by preceding queues, scaled by 2 ** 30.
        window: Number of tokens per round.
    """

    totals: Sequence[int]
    shares: Sequence[int]
    window: int

    @classmethod
    def of(
        cls, totals: Sequence[int], weights: Sequence[Fraction], window: int
    ) -> RoundRobinSchedule:
        """Build a schedule from queues listed in the order they will be exhausted.

        An exhausted queue's capacity goes to the later queues in proportion to their weights.
        """
        shares = [
            round(w / sum(weights[i:]) * 2**_SHARE_BITS) for i, w in enumerate(weights)
        ]
        return cls(totals, shares, window)

    def sent(
        self, queues: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens emitted in ``rounds`` rounds by each queue and by its predecessors."""
        total_emitted = np.minimum(rounds * self.window, sum(self.totals))
        capacity = total_emitted
        emitted = np.zeros_like(total_emitted)
        preceding = np.zeros_like(total_emitted)
        for queue in range(queues.max(initial=-1) + 1):
            high = capacity >> _SHARE_BITS
            low = capacity & (2**_SHARE_BITS - 1)
            credit = high * self.shares[queue] + (
                low * self.shares[queue] >> _SHARE_BITS
            )
            # A queue cannot exceed its total or leave more capacity than later queues can fill.
            tokens = np.clip(
                credit, capacity - sum(self.totals[queue + 1 :]), self.totals[queue]
            )
            queue_mask = queues == queue
            np.copyto(emitted, tokens, where=queue_mask)
            np.copyto(preceding, total_emitted - capacity, where=queue_mask)
            capacity = capacity - tokens
        return emitted, preceding

    def window_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Binary search for the window containing the token at each queue position."""
        windows = np.zeros_like(positions)
        for bit in reversed(range((sum(self.totals) // self.window).bit_length())):
            candidates = windows + (1 << bit)
            windows = np.where(
                self.sent(queues, candidates)[0] <= positions, candidates, windows
            )
        return windows


def pack_mixture(
    docs: DataFrame,
    encoder: DocumentEncoder,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Split documents into chunks and assign each chunk to a window.

    Args:
        docs: Input documents. Null text is treated as empty and yields only the end token.
        encoder: Encodes text as token ids.
        window: Number of tokens per window.
        weights: Target source proportions, defaulting to those of the corpus. Nothing is dropped
            or repeated to meet them: once a source is exhausted, the others share its capacity.
            Null or unlisted sources go into the shared queue, weighted by their corpus share.

    Returns:
        One row per chunk: the id, ``source``, ``start`` (token offset in the document),
        ``length``, ``doc_tokens``, ``sequence_id`` (zero-based window index), ``offset`` (within
        the window) and ``ids`` (32-bit little-endian). Long documents span multiple windows.
        Duplicate rows and rows with a null id are packed normally. Other columns are ignored,
        and empty input produces no chunks.
    """
    if window < 1 or any(
        w * window < sum(weights.values()) for w in (weights or {}).values()
    ):
        raise ValueError(
            "the window, and each weight's share of it, must be a token or more"
        )
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")

    tokenized_df = materialize(
        _tokenize(docs, encoder, id_col, text_col, source_col), "token-ids"
    )
    n_docs, n_tokens = tokenized_df.selectExpr(
        "count(*)", "coalesce(sum(doc_tokens), 0)"
    ).first()
    sources, schedule = _build_schedule(tokenized_df, n_tokens, weights, window)

    source_pos = F.array_position(array_literal(sources, "string"), F.col("source"))
    shared_queue = sources.index(None)
    queued_df = tokenized_df.withColumn(
        "queue", F.when(source_pos > 0, source_pos - 1).otherwise(shared_queue)
    )
    sort_cols = ["draw", "id", "source", "ids"]
    offsets_df = with_offsets(queued_df, "queue", "doc_tokens", sort_cols, n_docs)

    split_batch = partial(_split_documents, schedule=schedule, dtype=encoder.dtype)
    return map_slices(
        offsets_df, split_batch, _CHUNKS_SCHEMA, ENCODE_BYTES
    ).withColumnRenamed("id", id_col)


def assemble_windows(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks per window into ``sequence_id``, padded ``ids`` and ``piece_lengths``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _tokenize(
    docs: DataFrame,
    encoder: DocumentEncoder,
    id_col: str,
    text_col: str,
    source_col: str,
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = encoder.encode(batch["text"])
        return batch["id"], batch["source"], token_ids.lengths, token_ids.to_bytes()

    texts_df = docs.select(
        column(id_col).cast("long").alias("id"),
        column(source_col).cast("string").alias("source"),
        sanitize_text_column(text_col).alias("text"),
    )
    schema = "id long, source string, doc_tokens long, ids binary"
    encoded_df = map_slices(
        repartition_small_texts(texts_df), encode_batch, schema, ENCODE_BYTES
    )
    return encoded_df.withColumn("draw", F.xxhash64("id", "ids"))


def _build_schedule(
    tokenized_df: DataFrame,
    n_tokens: int,
    weights: Mapping[str, float] | None,
    window: int,
) -> tuple[list[str | None], RoundRobinSchedule]:
    """Return each queue's source (``None`` for the shared queue) and the schedule."""
    counts_df = (
        tokenized_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")).dropna()
    )
    if weights is None:
        totals = dict(
            counts_df.where(F.col("tokens") >= float(MIN_SHARE * n_tokens)).collect()
        )
        weights = dict(totals)
    else:
        totals = dict(counts_df.where(F.col("source").isin(list(weights))).collect())

    remaining_tokens = n_tokens - sum(totals.values())
    named_share = Fraction(n_tokens - remaining_tokens, max(n_tokens, 1))
    named_weight = sum(Fraction(weights[source]) for source in totals)
    targets = {
        s: named_share * Fraction(weights[s]) / named_weight for s in sorted(totals)
    }
    # A minimum of one token per round stops a document spanning more windows than it has tokens.
    targets = {
        source: max(share, Fraction(1, window)) for source, share in targets.items()
    }
    totals[None], targets[None] = remaining_tokens, max(1 - named_share, MIN_SHARE)

    sources = sorted(targets, key=lambda source: totals[source] / targets[source])
    return sources, RoundRobinSchedule.of(
        [totals[s] for s in sources], [targets[s] for s in sources], window
    )


def _split_documents(
    batch: pa.RecordBatch, schedule: RoundRobinSchedule, dtype: np.dtype
) -> Columns:
    """Split each document into chunks at the boundaries of its queue's per-window slots."""
    queues, doc_starts, doc_lengths = (
        batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    first_windows = schedule.window_of(queues, doc_starts)
    n_windows = (
        schedule.window_of(queues, doc_starts + doc_lengths - 1) - first_windows + 1
    )

    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_windows)
    windows = concat_ranges(first_windows, n_windows)
    slot_start, preceding_start = schedule.sent(queues[doc_idx], windows)
    slot_end, preceding_end = schedule.sent(queues[doc_idx], windows + 1)
    starts = np.maximum(slot_start, doc_starts[doc_idx])
    lengths = np.minimum(slot_end, (doc_starts + doc_lengths)[doc_idx]) - starts
    offsets = preceding_end - preceding_start + starts - slot_start

    non_empty = lengths > 0
    doc_idx = doc_idx[non_empty]
    starts = starts[non_empty]
    lengths = lengths[non_empty]
    token_ids = RaggedArray(
        RaggedArray.from_bytes(batch["ids"], dtype).values.astype("<u4"),
        lengths_to_bounds(lengths),
    )
    return (
        batch["id"].take(doc_idx),
        batch["source"].take(doc_idx),
        starts - doc_starts[doc_idx],
        lengths,
        doc_lengths[doc_idx],
        windows[non_empty],
        offsets[non_empty],
        token_ids.to_bytes(),
    )
