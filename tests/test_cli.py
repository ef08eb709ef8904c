"""End-to-end CLI tests, from CSV input to result files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pandas as pd
import pytest

from foldcast.cli import main
from foldcast.sources.schemas import POSTS
from foldcast.sources.uploads import UploadTable
from foldcast.streaming.flats import MarketLevelStream
from tests.helpers import read_csv_folder, read_records

pytestmark = pytest.mark.usefixtures("spark")


def export_table(small_dir, tmp_path, table):
    path = tmp_path / f"{table}.csv"
    pdf = pd.read_parquet(Path(small_dir) / f"{table}.parquet")
    pdf.rename(columns={"list_date": "date", "sale_price": "SalePrice"}).to_csv(
        path, index=False
    )
    return str(path)


@pytest.mark.parametrize(
    ("job", "options", "result", "label"),
    [
        ("flats", ["--trees", "1", "--folds", "1"], "forecast", "price"),
        ("houses", ["--quick", "--trees", "1"], "forecast", "sale_price"),
        ("posts", ["--words-only", "--metric", "precision"], "labels", "target"),
    ],
)
def test_jobs_run_from_csv_files(small_dir, tmp_path, job, options, result, label):
    train, score = (
        export_table(small_dir, tmp_path, f"{job}_{split}")
        for split in ("train", "score")
    )
    assert (
        main(
            [
                job,
                "--train",
                train,
                "--score",
                score,
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        == 0
    )
    output_rows = read_csv_folder(tmp_path / result)
    assert list(output_rows[0]) == ["id", label]
    expected = sorted(row["id"] for row in read_records(small_dir, f"{job}_score"))
    assert sorted(int(row["id"]) for row in output_rows) == expected


def test_flats_training_and_scoring_run_separately(small_dir, tmp_path):
    train, score = (
        str(Path(small_dir) / f"flats_{split}.parquet") for split in ("train", "score")
    )
    output = ["--output", str(tmp_path)]
    assert (
        main(["train-flats", "--train", train, "--trees", "1", "--folds", "1", *output])
        == 0
    )
    assert (
        main(
            [
                "price-flats",
                "--score",
                score,
                "--model",
                str(tmp_path / "model"),
                *output,
            ]
        )
        == 0
    )
    n_listings = len(read_records(small_dir, "flats_score"))
    assert len(read_csv_folder(tmp_path / "forecast")) == n_listings


def test_ingest_is_idempotent(spark, small_dir, tmp_path):
    files = export_table(small_dir, tmp_path, "posts_train")
    output = str(tmp_path / "table")
    for _ in range(2):
        assert main(["ingest", "posts", "--files", files, "--output", output]) == 0
    n_posts = len(read_records(small_dir, "posts_train"))
    assert UploadTable(spark, output, POSTS).accepted().count() == n_posts


def test_streaming_job_processes_available_data_and_exits(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "job")
    landing.mkdir()
    shutil.copy(Path(small_dir) / "flats_train.parquet", landing)
    assert (
        main(["stream", "market-level", "--landing", str(landing), "--output", output])
        == 0
    )
    (n_listings,) = (
        MarketLevelStream(spark, output).result().selectExpr("sum(listings)").first()
    )
    assert n_listings == len(read_records(small_dir, "flats_train"))


def test_invalid_input_logs_error_and_exits_nonzero(small_dir, tmp_path, caplog):
    posts = str(Path(small_dir) / "posts_train.parquet")
    assert (
        main(["flats", "--train", posts, "--score", posts, "--output", str(tmp_path)])
        == 2
    )
    assert "lack the columns list_date" in caplog.text
