"""Tiled pairwise comparison of rows within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.llm.support.tasks import Columns, map_groups
from foldcast.operators.lookup import MaterializedLookup

# Bit flags for a tile's ``side`` column. A block paired with itself is on both sides.
LEFT, RIGHT, BOTH = 1, 2, 3


def get_side_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the left and right sides of a tile."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side & LEFT), np.flatnonzero(side & RIGHT)


def map_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    block_share: Column,
    work: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
    settled: Column | None = None,
) -> DataFrame:
    """Apply ``work`` to tiles so that each pair of rows in a group is compared in exactly one tile.

    A group that fits in one block forms a single tile. Larger groups are hash-partitioned into
    blocks by ``id``, and each pair of blocks forms a tile. Rows are replicated once per block, and
    row pairs are never materialized.

    Args:
        rows: The input, which should be materialized because it is scanned more than once.
        keys: The grouping columns. Must be non-null.
        block_share: The fraction of a block that each row occupies, which bounds task memory.
        work: Called with the rows of one tile, including their ``side``. Either side may be empty.
        schema: The output schema of ``work``.
        settled: Flags rows that do not need to be compared with each other. Their blocks are never
            paired together, so a group with few unflagged rows is processed in linear time.
    """
    rows = rows.withColumns(
        {"share": block_share, "settled": F.lit(False) if settled is None else settled}
    )
    oversized_groups = (
        rows.groupBy(*keys)
        .agg(
            F.expr("int(ceil(sum(if(settled, 0, share)))) AS open_blocks"),
            F.expr("int(ceil(sum(if(settled, share, 0)))) AS settled_blocks"),
            F.expr("sum(share) > 1 AS oversized"),
        )
        .where("oversized")
    )
    tiled_df = (
        MaterializedLookup.of(oversized_groups.drop("oversized"), keys)
        .join(rows)
        .fillna({"open_blocks": 1, "settled_blocks": 0})
        .where("open_blocks > 0")
        .withColumn("settled", F.expr("settled AND settled_blocks > 0"))
        .selectExpr(
            "*",
            "if(settled, open_blocks + pmod(xxhash64(id), settled_blocks),"
            " pmod(xxhash64(id), open_blocks)) AS block",
            "explode(sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (share, settled, open_blocks, settled_blocks, block, partner)",
            "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
            f"if(block = partner, {BOTH}, if(block < partner, {LEFT}, {RIGHT})) AS side",
        )
    )
    return map_groups(tiled_df, [*keys, "tile"], work, schema)
