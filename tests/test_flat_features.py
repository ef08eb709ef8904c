"""Example-based and property-based tests for time folds and point-in-time features."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldcast.core.tables import InputError, create_local_table
from foldcast.functions.months import parse_month_index
from foldcast.operators.time_folds import TimeFolds
from foldcast.plans.flats import features, queries
from foldcast.plans.flats.features import MONTH, STREET_ENCODER, ScoringStatistics
from foldcast.sources.inputs import read_table
from foldcast.sources.schemas import to_ddl
from tests.helpers import assert_rows


def count_months_per_fold(months, n_folds):
    starts = TimeFolds.over(months, n_folds).starts
    month_counts = Counter(sum(month >= start for start in starts) for month in months)
    return [month_counts[fold] for fold in range(len(starts) + 1)]


@pytest.mark.parametrize(
    ("n_months", "n_folds", "sizes"),
    [
        (1, 5, [1]),
        (3, 5, [1, 1, 1]),
        (6, 2, [2, 2, 2]),
        (14, 5, [2, 2, 2, 2, 2, 4]),
        (74, 5, [12, 12, 12, 12, 12, 14]),
    ],
)
def test_fold_sizes(n_months, n_folds, sizes):
    assert count_months_per_fold(range(n_months), n_folds) == sizes


@given(st.sets(st.integers(0, 500), min_size=1), st.integers(1, 8))
def test_calendar_gaps_do_not_change_fold_sizes(months, n_folds):
    sizes = count_months_per_fold(months, n_folds)
    assert sizes == count_months_per_fold(range(len(months)), n_folds)
    assert min(sizes) >= 1
    assert len(sizes) == min(n_folds + 1, len(months))


@pytest.fixture
def listings(spark):
    records = [
        (1, "2011-1", 1, 10.0, 100.0),
        (2, "2011-01", 2, 20.0, 300.0),
        (3, "2011-2", 1, 10.0, 500.0),
        (4, "2011-3", 1, 20.0, 400.0),
        (5, "2011-4", 3, 0.0, 900.0),
        (6, "2011-5", 3, 10.0, 600.0),
        (7, "2011-6", 1, 10.0, 1000.0),
    ]
    schema = "id bigint, list_date string, street_id bigint, area double, price double"
    return create_local_table(spark, records, schema)


def test_market_level_and_street_encoding_match_expected_values(listings):
    market, _ = features.fit_monthly_means_and_folds(listings)
    folds = TimeFolds.over(market.months, 2)
    df = STREET_ENCODER.out_of_fold(
        folds.assign(features.with_month_index(listings), MONTH), folds
    )
    df = market.level_before_fold(df, folds, "level")
    assert_rows(
        df.select("id", "fold", "level", *STREET_ENCODER.names),
        [
            (1, 0, None, 300.0, 300.0, 30.0, 2),
            (2, 0, None, 300.0, 300.0, 15.0, 1),
            (3, 0, 200.0, 300.0, 300.0, 30.0, 2),
            (4, 1, 350.0, 300.0, 300.0, 30.0, 2),
            (5, 1, 350.0, 300.0, 300.0, 25.0, 0),
            (6, 2, 500.0, 900.0, 900.0, 23.75, 1),
            (7, 2, 500.0, 1000 / 3, 400.0, 80 / 3, 3),
        ],
    )


def test_disabling_warm_up_encoding_prevents_target_leakage(listings):
    df, folds = features.with_folds(listings)
    encoded = STREET_ENCODER.out_of_fold(df, folds, encode_warm_up=False).where(
        "id < 4"
    )
    expected = [(1, None, 0), (2, None, 0), (3, 100.0, 1)]
    assert_rows(encoded.select("id", "street_price_mean", "street_count"), expected)


def test_market_level_as_of_any_month(spark, listings):
    market, _ = features.fit_monthly_means_and_folds(listings.where("id <> 6"))
    dates = ["1999-1", "2011-1", "2011-5", "2011-6", "2030-1"]
    months = create_local_table(spark, zip(dates), "list_date string")
    levels = market.level_as_of(features.with_month_index(months), "level")
    assert_rows(
        levels.select("list_date", "months_used", "level"),
        [
            ("1999-1", 0, 3200 / 6),
            ("2011-1", 0, 3200 / 6),
            ("2011-5", 4, 500.0),
            ("2011-6", 4, 500.0),
            ("2030-1", 5, 600.0),
        ],
    )


@pytest.mark.parametrize("fold", [1, 4])
def test_no_target_leakage_from_current_or_later_folds(spark, small_dir, fold):
    train_df = read_table(spark, small_dir, "flats_train")
    folds_df, _ = features.with_folds(train_df)
    perturbed_df = folds_df.withColumn(
        "price", F.expr(f"if(fold >= {fold}, id, price)")
    )
    before, after = (
        features.training_features(df)[0].where(f"fold = {fold}").drop("price")
        for df in (train_df, perturbed_df)
    )
    assert_rows(after, before)


def test_reloaded_statistics_produce_same_features(spark, small_dir, tmp_path):
    score_df = read_table(spark, small_dir, "flats_score")
    fitted = ScoringStatistics.fit(read_table(spark, small_dir, "flats_train"))
    assert ScoringStatistics.load(spark, str(tmp_path)) is None
    fitted.save(str(tmp_path))
    features_df = ScoringStatistics.load(spark, str(tmp_path)).features(score_df)
    assert features_df.dtypes == list(features.SCORING_TABLE_COLUMNS.items())
    assert len(features.get_feature_names(features_df)) == 40
    assert_rows(features_df, fitted.features(score_df))


def test_training_features_overwrite_existing_table(
    spark, small_dir, empty_dir, tmp_path
):
    assert not queries.flat_training_features(spark, small_dir, str(tmp_path)).isEmpty()
    queries.flat_training_features(spark, empty_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "training_features")).isEmpty()


def test_scoring_features_must_match_stored_training_schema(spark, small_dir, tmp_path):
    reordered = to_ddl(dict(reversed(features.FEATURE_COLUMNS.items())))
    create_local_table(spark, [], reordered).write.parquet(
        str(tmp_path / "training_features")
    )
    with pytest.raises(InputError, match="differ in their order"):
        queries.flat_scoring_features(spark, small_dir, str(tmp_path))


def test_rejects_listings_missing_required_columns(spark, small_dir):
    with pytest.raises(InputError, match="rooms, kw3"):
        features.training_features(
            read_table(spark, small_dir, "flats_train").drop("kw3", "rooms")
        )


def test_cutoff_months_compare_chronologically():
    assert parse_month_index("2012-02") == parse_month_index("2012-2")
    assert parse_month_index("2012-2") < parse_month_index("2012-10")
    with pytest.raises(ValueError, match="2012-13"):
        parse_month_index("2012-13")
