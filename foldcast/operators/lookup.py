"""A many-to-one left join that keeps partitions balanced regardless of join key skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.core.execution import pin
from foldcast.core.tables import materialize
from foldcast.functions.expressions import quoted

JoinType = Literal["left", "left_semi", "left_anti"]

# Lookup tables hold a key and a few numeric columns, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# This many bytes of string or binary data count as one extra row towards the broadcast limit.
BYTES_PER_ROW = 128

# Any key that is not a hot key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_lookup_rows: int,
    how: JoinType = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` onto ``df``. Rows with a null or unmatched key get nulls.

    Args:
        df: The large side of the join. Its rows are never duplicated.
        lookup_df: At most one row per key. With no keys, its single row applies to all rows.
        keys: The join key columns.
        max_lookup_rows: A guaranteed upper bound on the row count of ``lookup_df``, used to choose
            the join strategy. For a table with string columns, use :class:`MaterializedLookup`,
            which also accounts for their size in bytes.
        how: The join type. Semi and anti joins filter rows instead of adding columns.
        key_counts: The precomputed ``count`` of each key in ``df``, to avoid an extra scan.
    """
    if not keys:
        return _with_literal_columns(df, lookup_df)
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return MaterializedLookup.of(lookup_df, keys).join(df, how, key_counts=key_counts)


@dataclass(frozen=True)
class MaterializedLookup:
    """A materialized lookup table and its measured size, for when no bound is known in advance."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, lookup_df: DataFrame, keys: Sequence[str]) -> MaterializedLookup:
        """Materialize a table of numeric, string and binary columns. Keys must be unique."""
        return cls.measure(materialize(lookup_df, "lookup"), keys)

    @classmethod
    def measure(
        cls, materialized_df: DataFrame, keys: Sequence[str]
    ) -> MaterializedLookup:
        """Like :meth:`of`, for a table that is already materialized."""
        size_exprs = [
            f"coalesce(sum(octet_length({quoted(name)})), 0)"
            for name, sql_type in materialized_df.dtypes
            if sql_type in ("string", "binary")
        ]
        n_rows, *n_bytes = materialized_df.selectExpr("count(*)", *size_exprs).first()
        return cls(materialized_df, keys, n_rows + sum(n_bytes) // BYTES_PER_ROW)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is broadcast, so a join scans its input once regardless of skew."""
        return self.size <= MAX_BROADCAST_ROWS

    def join(
        self,
        df: DataFrame,
        how: JoinType = "left",
        skewed: bool = True,
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table onto ``df``. Pass ``skewed=False`` to skip hot key detection."""
        keys = list(self.keys)
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), keys, how)
        if not skewed:
            return df.join(self.table, keys, how)
        counts_df = (
            df.groupBy(*map(quoted, keys)).count() if key_counts is None else key_counts
        )
        return _skew_join(df, self.table, keys, how, counts_df)


def _with_literal_columns(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    values = lookup_df.first() or [None] * len(lookup_df.columns)
    return df.withColumns(
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(lookup_df.schema, values)
        }
    )


def _skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, counts_df: DataFrame
) -> DataFrame:
    """Use a broadcast join for the hot keys and a shuffle join for the remaining rows."""
    quoted_keys = [quoted(key) for key in keys]
    top_keys_df = counts_df.orderBy(F.desc("count"), *quoted_keys).limit(MAX_HOT_KEYS)
    hot_keys_df = F.broadcast(
        pin(top_keys_df.select(*quoted_keys), MAX_HOT_KEYS, "hot keys")
    )
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys_df, keys, "left_semi"))

    # Use null-safe equality so null can be a hot key: a shuffle sends all null keys to one task.
    is_hot = [df[key].eqNullSafe(hot_keys_df[key]) for key in quoted_keys]
    hot_df = df.join(hot_keys_df, is_hot, "left_semi").join(hot_lookup_df, keys, how)
    remaining_df = df.join(hot_keys_df, is_hot, "left_anti").join(lookup_df, keys, how)
    return hot_df.unionByName(remaining_df)
