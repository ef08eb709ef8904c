"""Tests for physical plan properties that affect cluster performance but not query results."""

from __future__ import annotations

import re

import pytest
from foldcast.plans.flats import features
from foldcast.plans.flats import queries as flats
from foldcast.plans.houses import queries as houses
from foldcast.plans.posts import queries as posts
from foldcast.plans.uploads import queries as uploads
from foldcast.sources.inputs import read_input, read_table
from foldcast.sources.schemas import HOUSES
from tests.helpers import executed_plans, get_physical_plan, count_table_scans

pytestmark = pytest.mark.usefixtures("no_automatic_tuning")


def count_shuffles(df):
    """Count shuffles, excluding the round-robin repartitioning applied only to small inputs."""
    return len(re.findall(r"\bExchange (?!RoundRobin)", get_physical_plan(df)))


@pytest.mark.parametrize(
    "query",
    [
        flats.flat_base_features,
        flats.flat_fold_membership,
        houses.house_holdout_split,
        posts.post_char_tfidf,
        uploads.csv_rejected_records,
    ],
)
def test_query_does_not_shuffle(spark, small_dir, query):
    assert count_shuffles(query(spark, small_dir)) == 0


@pytest.mark.parametrize(
    "query",
    [
        flats.flat_street_stats,
        flats.checkpoint_gaps,
        posts.post_char_ngrams,
        uploads.csv_file_audit,
    ],
)
def test_query_shuffles_once_after_partial_aggregation(spark, small_dir, query):
    df = query(spark, small_dir)
    assert count_shuffles(df) == 1
    assert re.search(
        r"Exchange hashpartitioning.*\n.*functions=\[partial_", get_physical_plan(df)
    )


def test_scan_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(flats.flat_street_stats(spark, small_dir))
    assert "ReadSchema: struct<street_id:bigint,area:double,price:double>" in plan


def test_csv_input_is_parsed_once(spark, small_dir, tmp_path):
    path = str(tmp_path / "sales.csv")
    read_table(spark, small_dir, "houses_train").write.csv(path, header=True)
    sales = read_input(spark, path, HOUSES)
    with executed_plans(spark) as plans:
        assert sales.count() == read_table(spark, small_dir, "houses_train").count()
    assert count_table_scans("sales.csv", plans) == 0
