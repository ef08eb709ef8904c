"""URL filtering with allowlists and blocklists that are too large to hold as Python objects.

Spark writes the rules to files sorted by a 64-bit xxHash. Each executor gets one copy, which its
workers memory-map and probe by binary search. Every digest match is verified against the stored
key, so a hash collision cannot affect a verdict.
"""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.execution import TooManyRowsError, collect_bounded
from foldcast.core.storage import join_path, get_qualified_uri
from foldcast.core.tables import materialize, write_new_table
from foldcast.llm.support.files import write_atomically, create_task_folder
from foldcast.llm.support.tasks import (
    Columns,
    map_groups,
    map_values,
    sanitize_text_column,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"

FILE_BYTES = 64 << 20

# Every executor stores the files on local disk, so this caps their size at 32 GB.
MAX_FILES = 512

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42

# Suffix of the sentinel key that marks a host as having rules. No host or path contains it.
_HOST_MARKER = "?"

_ABSENT = -1
_VERDICT_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after a URL's first ``://``. Both are empty if it has none.

    The host ends at ``/``, ``?`` or ``#`` and is lowercased (ASCII only). The path runs from there
    up to ``?`` or ``#``.
    """
    pattern = "://([^/?#]*)([^?#]*)"
    return _lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(
        url, pattern, 2
    )


@dataclass(frozen=True)
class DigestArray:
    """Rule keys sorted by digest, each with a block flag."""

    digests: np.ndarray
    keys: pa.Array
    blocks: np.ndarray

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return the block flag of each key, or -1 if the key is not found."""
        flags = np.full(len(digests), _ABSENT, np.int8)
        positions = np.searchsorted(self.digests, digests)
        ends = np.searchsorted(self.digests, digests, side="right")
        while len(pending := np.flatnonzero((positions < ends) & (flags == _ABSENT))):
            is_match = pc.equal(self.keys.take(positions[pending]), keys.take(pending))
            matched = pending[is_match.to_numpy(zero_copy_only=False)]
            flags[matched] = self.blocks[positions[matched]]
            positions[pending] += 1
        return flags


@lru_cache(maxsize=MAX_FILES)
def _load_digest_array(file_name: str) -> DigestArray:
    with pa.memory_map(SparkFiles.get(file_name)) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return DigestArray(
        batch["digest"].to_numpy(), batch["key"], batch["blocks"].to_numpy()
    )


@dataclass(frozen=True)
class UrlFilter:
    """A URL filter backed by hash-partitioned rule files.

    Attributes:
        files: The file name of each non-empty partition, keyed by digest modulo ``n_files``.
        n_files: The number of hash partitions.
        max_labels: The maximum number of dot-separated labels in any rule's host.
        path_lengths: The distinct lengths of the rule paths.
    """

    files: Mapping[int, str]
    n_files: int
    max_labels: int
    path_lengths: Sequence[int]

    @classmethod
    def build(cls, rules: DataFrame, folder: str) -> UrlFilter:
        """Build and save a filter from ``host``, ``path`` and ``action`` (allow or block) columns.

        A null or empty path covers the whole host, and a missing leading slash is added. Rules
        with no host or an unknown action are dropped. If the same host and path are both allowed
        and blocked, block takes precedence. An empty rule list is valid and matches nothing.
        Fails if the folder already contains a rule list.
        """
        spark = rules.sparkSession
        keys_df = materialize(_build_rule_keys(rules), "url-keys")
        n_bytes = keys_df.selectExpr(
            "coalesce(sum(octet_length(key) + 13), 1)"
        ).first()[0]
        n_files = math.ceil(n_bytes / FILE_BYTES)
        if n_files > MAX_FILES:
            raise TooManyRowsError(
                f"the rules take {n_bytes} bytes, too much for every executor"
            )
        output_dir = create_task_folder(spark, join_path(folder, "digests"))
        version = uuid.uuid4().hex

        def write_partition(batch: pa.RecordBatch) -> Columns:
            part_id = batch["part"][0].as_py()
            file_name = f"urls-{version}-{part_id}.arrow"
            sorted_batch = batch.select(["digest", "key", "blocks"]).sort_by("digest")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_file(sink, sorted_batch.schema) as writer:
                writer.write_batch(sorted_batch)
            write_atomically(join_path(output_dir, file_name), sink.getvalue())
            lengths = pc.unique(batch["path_length"]).to_pylist()
            return (
                [part_id],
                [file_name],
                [n_files],
                [pc.max(batch["labels"]).as_py()],
                [lengths],
            )

        partitioned_df = keys_df.withColumn("part", F.pmod("digest", F.lit(n_files)))
        schema = "part long, file string, n_files int, max_labels int, path_lengths array<int>"
        write_new_table(
            map_groups(partitioned_df, ["part"], write_partition, schema),
            join_path(folder, "manifest"),
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> UrlFilter:
        """Load a saved filter and distribute its rule files to the executors."""
        manifest_df = spark.read.parquet(join_path(folder, "manifest"))
        entries = collect_bounded(manifest_df, MAX_FILES, "digest files")
        for entry in entries:
            spark.sparkContext.addFile(
                get_qualified_uri(spark, join_path(folder, "digests", entry.file))
            )
        return cls(
            files={entry.part: entry.file for entry in entries},
            n_files=max((entry.n_files for entry in entries), default=1),
            max_labels=max((entry.max_labels for entry in entries), default=0),
            path_lengths=sorted(
                {length for entry in entries for length in entry.path_lengths}
            ),
        )

    def judge(
        self, df: DataFrame, url_col: str = "url", default: str = ALLOW
    ) -> DataFrame:
        """Add ``host``, ``path``, the matched ``rule`` and the ``verdict``, without a shuffle.

        A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
        longest match (host plus path) takes precedence, with ties broken by the longer host. If no
        rule matches, as for null, empty and malformed URLs, the rule is null and the verdict is
        ``default``. All rows are returned, including duplicates, and existing columns with these
        names are overwritten.
        """
        if default not in (ALLOW, BLOCK):
            raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")

        def compute_verdicts(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            matches = self._winners(hosts.to_pylist(), paths.to_pylist())
            return pa.array(
                [match or (None, default) for match in matches], _VERDICT_TYPE
            )

        host, path = split_host_and_path(sanitize_text_column(url_col))
        df = df.withColumns({"host": host, "path": path})
        schema = "rule string, verdict string"
        verdicts = map_values(
            df.sparkSession, compute_verdicts, schema, F.col("host"), F.col("path")
        )
        return with_struct_fields(df, verdicts)

    def _winners(
        self, hosts: list[str], paths: list[str]
    ) -> list[tuple[str, str] | None]:
        """Return each URL's best match, probing path prefixes only for domains that have rules."""
        domains_by_host = {host: self._domains(host) for host in set(hosts)}
        domains = list(
            {domain for suffixes in domains_by_host.values() for domain in suffixes}
        )
        flags = self._probe([domain + _HOST_MARKER for domain in domains])
        domains_with_rules = {
            domain for domain, flag in zip(domains, flags) if flag != _ABSENT
        }

        candidates = [
            (len(domain) + length, len(domain), row_index, domain + path[:length])
            for row_index, (host, path) in enumerate(zip(hosts, paths))
            for domain in domains_by_host[host]
            if domain in domains_with_rules
            for length in self.path_lengths
            if length <= len(path)
        ]
        flags = self._probe([rule for *_, rule in candidates])
        matches = [(*candidates[i], flags[i]) for i in np.flatnonzero(flags != _ABSENT)]

        best_matches: list[tuple[str, str] | None] = [None] * len(hosts)
        for *_, row_index, rule, is_blocked in sorted(matches):
            best_matches[row_index] = (rule, BLOCK if is_blocked else ALLOW)
        return best_matches

    def _domains(self, host: str) -> list[str]:
        labels = host.rsplit(".", self.max_labels)
        return [
            ".".join(labels[-n:])
            for n in range(1, min(len(labels), self.max_labels) + 1)
        ]

    def _probe(self, keys: list[str]) -> np.ndarray:
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        key_array = pa.array(keys, pa.string())
        part_ids = digests % self.n_files
        flags = np.full(len(keys), _ABSENT, np.int8)
        for part_id, file_name in self.files.items():
            indices = np.flatnonzero(part_ids == part_id)
            flags[indices] = _load_digest_array(file_name).find(
                digests[indices], key_array.take(indices)
            )
        return flags


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one key per distinct rule, plus a sentinel key for each host that has rules."""
    valid_df = rules.select(
        _lower_ascii(sanitize_text_column("host")).alias("host"),
        F.regexp_replace(sanitize_text_column("path"), "^(?=[^/])", "/").alias("path"),
        "action",
    ).where(F.col("action").isin(ALLOW, BLOCK) & F.col("host").rlike(r"\A[^/?#]+\z"))
    return (
        valid_df.selectExpr(
            "*", f"explode(array(host || path, host || '{_HOST_MARKER}')) AS key"
        )
        .groupBy("key")
        .agg(
            F.expr(f"tinyint(bool_or(action = '{BLOCK}')) AS blocks"),
            F.expr("max(regexp_count(host, '[.]')) + 1 AS labels"),
            F.expr("max(length(path)) AS path_length"),
        )
        .withColumn("digest", F.xxhash64("key"))
    )
