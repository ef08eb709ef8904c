"""Streaming results must match the batch queries, even after a crash during a micro-batch."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foldcast.core.tables import create_local_table
from foldcast.plans.flats import queries as flats
from foldcast.plans.flats.duckdb_sql import WITH_LISTINGS
from foldcast.plans.loss_logs.queries import best_iteration
from foldcast.plans.posts import queries as posts
from foldcast.plans.posts.duckdb_sql import WITH_TERMS
from foldcast.plans.uploads.queries import csv_file_audit, flat_csv_ingest
from foldcast.sources.inputs import read_table
from foldcast.sources.schemas import FLATS, LOSS_LOGS_SCHEMA
from foldcast.streaming.flats import (
    ErrorMonitorStream,
    MarketLevelStream,
    ScoringFeatureStream,
    StreetStatsStream,
)
from foldcast.streaming.loss_logs import EarlyStoppingStream
from foldcast.streaming.posts import PostScoringStream, TermCountStream
from foldcast.streaming.uploads import UploadStream
from tests.helpers import assert_matches_sql, assert_rows, to_tuples, count_rows_read


@pytest.fixture
def stream_with_crash(spark, awkward_dir, tmp_path):
    """Stream a table in three random micro-batches, simulating a crash after writing the second.

    That batch's commit is missing from the checkpoint, so Spark replays it on restart.
    """

    def run_stream(table_name, job_factory, restart_factory=None):
        table = pq.read_table(Path(awkward_dir) / f"{table_name}.parquet")
        indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
        landing_dir = tmp_path / "landing"
        job_dir = tmp_path / "job"
        landing_dir.mkdir()

        def write_and_process(parts, job):
            for part in parts:
                pq.write_table(
                    table.take(indices[part::3]), landing_dir / f"{part}.parquet"
                )
            job.catch_up(job.arrivals(str(landing_dir), files_per_batch=1))
            return job

        write_and_process([0, 1], job_factory(spark, str(job_dir)))
        for commit_file in ("1", ".1.crc"):
            (job_dir / "progress" / "commits" / commit_file).unlink()
        return write_and_process(
            [2], (restart_factory or job_factory)(spark, str(job_dir))
        )

    return run_stream


def test_upload_stream_matches_batch(spark, awkward_dir, stream_with_crash):
    job = stream_with_crash("csv_files", partial(UploadStream, dataset=FLATS))
    assert_rows(job.result(), flat_csv_ingest(spark, awkward_dir))
    audit = csv_file_audit(spark, awkward_dir).where("dataset = 'flats'")
    assert [(job.quarantine().count(),)] == to_tuples(
        audit.selectExpr("sum(bad_shape + bad_value)")
    )


def test_market_level_stream_matches_batch(spark, awkward_dir, stream_with_crash):
    expected, means = [], []
    for month, _, _, n_listings, mean in sorted(
        to_tuples(flats.flat_time_folds(spark, awkward_dir))
    ):
        expected.append(
            (month, n_listings, mean, sum(means) / len(means) if means else None)
        )
        means += [] if mean is None else [mean]
    assert_rows(stream_with_crash("flats_train", MarketLevelStream).result(), expected)


def test_street_stats_stream_matches_batch(spark, awkward_dir, stream_with_crash):
    stats_df = stream_with_crash("flats_train", StreetStatsStream).result()
    assert_rows(
        stats_df, flats.flat_street_stats(spark, awkward_dir).select(stats_df.columns)
    )


def test_scoring_features_reuse_saved_stats_after_restart(
    spark, awkward_dir, stream_with_crash
):
    train_df = read_table(spark, awkward_dir, "flats_train")
    job_factories = (
        partial(ScoringFeatureStream, train=df) for df in (train_df, train_df.limit(0))
    )
    features_df = stream_with_crash("flats_score", *job_factories).result()
    assert_rows(features_df, flats.flat_scoring_features(spark, awkward_dir))


def test_error_monitor_deduplicates_rows(spark, awkward_dir, stream_with_crash):
    job_factory = partial(
        ErrorMonitorStream, train=read_table(spark, awkward_dir, "flats_train")
    )
    sql = f"""{WITH_LISTINGS}
        SELECT model, year_month_idx, count(*) AS n_rows, avg(abs(price - pred)) AS mae
        FROM (SELECT DISTINCT * FROM flat_backtests) JOIN train USING (id)
        WHERE NOT isnan(price - pred) GROUP BY ALL"""
    assert_matches_sql(
        stream_with_crash("flat_backtests", job_factory).result(), sql, awkward_dir
    )


def test_term_counts_and_vocabulary_match_batch(spark, awkward_dir, stream_with_crash):
    job = stream_with_crash("posts_train", TermCountStream)
    sql = f"{WITH_TERMS} SELECT * FROM word_counts WHERE doc_count > 1"
    assert_matches_sql(job.result(), sql, awkward_dir)
    assert_rows(
        job.vocabulary().to_table(spark), posts.post_word_vocabulary(spark, awkward_dir)
    )


def test_early_stopping_stream_matches_batch(spark, awkward_dir, stream_with_crash):
    status_df = stream_with_crash("loss_logs", EarlyStoppingStream).result()
    assert_rows(status_df, best_iteration(spark, awkward_dir).drop("n_trees"))


def test_late_arriving_row_reverts_early_stop(spark, tmp_path):
    job = EarlyStoppingStream(spark, str(tmp_path))

    def store_and_get_status(batch_id, *losses):
        records = [(1, "houses", iteration, None, loss) for iteration, loss in losses]
        job.store(create_local_table(spark, records, LOSS_LOGS_SCHEMA), batch_id)
        return to_tuples(job.result().select("best_iter", "stop_iter"))

    assert store_and_get_status(0, (0, 5.0), (160, 6.0), (200, 1.0)) == [(0, 160)]
    assert store_and_get_status(1) == [(0, 160)]
    assert store_and_get_status(2, (100, 4.0)) == [(200, None)]


def count_rows_read_per_batch(spark, store_batch):
    return [
        count_rows_read(spark, partial(store_batch, batch_id)) for batch_id in range(8)
    ]


def test_early_stopping_reads_stay_bounded_as_log_grows_with_late_rows(spark, tmp_path):
    job = EarlyStoppingStream(spark, str(tmp_path), runs_per_bucket=4)

    def store_batch(batch_id):
        log_df = spark.range(0, 40_000, 1, 1).selectExpr(
            f"if(id = 0, 0, {4 * batch_id} + id % 4) AS run_id",
            "'flats' AS task",
            f"int(if(id = 0, {10**6 + batch_id}, id)) AS iter",
            "0D AS learn_loss",
            f"rand({batch_id}) AS valid_loss",
        )
        job.store(log_df, batch_id)

    _, second_batch_reads, *_, last_batch_reads = count_rows_read_per_batch(
        spark, store_batch
    )
    assert 0 < last_batch_reads < 1.01 * second_batch_reads


def test_error_monitor_reads_stay_bounded_as_history_grows(spark, tmp_path):
    batch_size = 20_000
    landing_dir = tmp_path / "landing"
    train_df = spark.range(8 * batch_size).selectExpr(
        "id", "'2012-2' AS list_date", "rand(1) AS price"
    )
    job = ErrorMonitorStream(spark, str(tmp_path / "job"), train_df)
    landing_dir.mkdir()
    query = job.start(
        job.arrivals(str(landing_dir)), interval="0 seconds", partitions=1
    )

    def store_batch(batch_id):
        ids = range(batch_id * batch_size, (batch_id + 1) * batch_size)
        batch = pa.table(
            {"id": ids, "model": ["a"] * batch_size, "pred": [1.0] * batch_size}
        )
        pq.write_table(batch, tmp_path / "next.parquet")
        (tmp_path / "next.parquet").rename(landing_dir / f"{batch_id}.parquet")
        query.processAllAvailable()

    try:
        _, second_batch_reads, *_, last_batch_reads = count_rows_read_per_batch(
            spark, store_batch
        )
    finally:
        query.stop()
    assert 0 < last_batch_reads < 1.5 * second_batch_reads
    assert to_tuples(job.result().select("n_rows")) == [(8 * batch_size,)]
