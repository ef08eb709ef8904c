"""Named queries over the flat tables in ``data_dir``.

Queries that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that train a model accept a ``budget``.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldcast.core.storage import join_path, is_write_complete, generate_shared_path
from foldcast.core.tables import (
    ID,
    create_local_table,
    require_same_features,
    union_with_origin,
    write_table,
)
from foldcast.operators.medians import approximate_median
from foldcast.operators.predictions import FoldGrid, average_folds, prediction_column
from foldcast.operators.regression_metrics import mae_by_model, mae_report
from foldcast.operators.time_folds import WARM_UP_FOLD
from foldcast.plans.flats import features
from foldcast.plans.flats.features import (
    MARKET_LEVEL,
    MONTH,
    PRICE,
    STREET,
    STREET_ENCODER,
)
from foldcast.sources.inputs import read_table

# Ensemble weights and folds of the external models with stored predictions.
STORED_WEIGHTS = MappingProxyType({"a": 0.5, "b": 0.3, "c": 0.2})
STORED_FOLDS = range(1, features.N_FOLDS + 1)

STREET_MEDIAN_RANK_ERROR = 0.01


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flats_train")


def _score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flats_score")


def _read_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_checkpoints")


def _weight_columns_ddl(weights: Mapping[str, float]) -> str:
    return ", ".join(f"weight_{model} double" for model in weights)


# Folds and features


def flat_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-independent features for both training and scoring listings.

    Month offsets are relative to the first training month, so the feature is consistent across
    both tables.
    """
    train = _train(spark, data_dir)
    first_month = features.with_month_index(train).agg(F.min(MONTH)).first()[0]
    listings = features.with_base_features(
        union_with_origin(train, _score(spark, data_dir)), first_month
    )
    return listings.selectExpr(
        "origin", ID, *features.DATE_FEATURES, *features.ROW_FEATURES
    )


def flat_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation fold assigned to each month in the training data.

    Listing counts and mean prices help identify sparse months and price trends before training.
    """
    market, folds = features.fit_monthly_means_and_folds(_train(spark, data_dir))
    return market.table.select(
        MONTH,
        (F.row_number().over(Window.orderBy(MONTH)) - 1).alias("month_rank"),
        folds.fold_of(MONTH).alias("fold"),
        F.col("n_rows").alias("listings"),
        F.col("mean_value").alias("mean_price"),
    )


def flat_fold_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold membership as one row per fold and listing, for training external models.

    A listing is ``valid`` in its own fold and ``train`` in every later one.
    """
    listings, folds = features.with_folds(_train(spark, data_dir))
    return folds.membership(listings, ID)


def flat_market_level_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market price level before the start of each training listing's fold.

    This captures price trends without leaking validation prices.
    """
    train = _train(spark, data_dir)
    market, folds = features.fit_monthly_means_and_folds(train)
    listings = folds.assign(features.with_month_index(train), MONTH)
    return market.level_before_fold(listings, folds, MARKET_LEVEL).select(
        ID, MONTH, "fold", MARKET_LEVEL
    )


def flat_market_level_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market price level before each scoring listing's month.

    ``months_used`` is the number of months the level is based on. With no history, the level falls
    back to the mean of all training prices.
    """
    market, _ = features.fit_monthly_means_and_folds(_train(spark, data_dir))
    listings = features.with_month_index(_score(spark, data_dir))
    return market.level_as_of(listings, MARKET_LEVEL).select(
        ID, MONTH, "months_used", MARKET_LEVEL
    )


def flat_street_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-street price statistics over the full training table.

    Streets with no priced listings are kept, with a count of 0.
    """
    return STREET_ENCODER.by_key(_train(spark, data_dir))


def approx_street_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median price per fold and street, computed from earlier folds.

    A quantile sketch with at most 1% rank error avoids the extra passes that an exact median
    needs for streets with very many listings.
    """
    listings, folds = features.with_folds(_train(spark, data_dir))
    return (
        folds.training_rows(listings.select("fold", STREET, PRICE).dropna())
        .groupBy(STREET, "fold")
        .agg(
            F.count("*").alias("n_prices"),
            approximate_median(PRICE, STREET_MEDIAN_RANK_ERROR).alias("approx_median"),
        )
        .select("fold", STREET, "n_prices", "approx_median")
    )


def flat_fold_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback statistics for unseen streets, one row per fold.

    A high ``unseen_listings`` count means the street features carry little signal in that fold.
    """
    listings, folds = features.with_folds(_train(spark, data_dir))
    return STREET_ENCODER.fold_fallbacks(listings, folds).selectExpr(
        "fold",
        "street_count AS n_prices",
        "street_price_mean AS price_mean",
        "street_price_median AS price_median",
        "street_price_per_sqm AS price_per_sqm",
        "n_rows AS listings",
        "n_unseen AS unseen_listings",
    )


def flat_street_encoding_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five out-of-fold street features for each training listing.

    The target encoding uses only earlier folds, which prevents leakage during validation.
    """
    encoded = features.PriceHistory.fit(_train(spark, data_dir)).with_street_prices()
    return encoded.select(ID, "fold", *features.STREET_FEATURES)


def flat_street_encoding_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five street features for each scoring listing.

    The encoder is fitted on all training prices. Unseen or missing streets fall back to the global
    statistics.
    """
    street_stats = STREET_ENCODER.fit(_train(spark, data_dir))
    encoded = features.with_street_prices(_score(spark, data_dir), street_stats)
    return encoded.select(ID, *features.STREET_FEATURES)


def flat_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the training table for the flat models: id, fold, price and 40 features.

    The table is written to ``<output_dir>/training_features``. All listings are kept, including
    those with missing values.
    """
    features_df, _ = features.training_features(_train(spark, data_dir))
    return write_table(
        features_df,
        join_path(
            output_dir or generate_shared_path(spark, "flats"), "training_features"
        ),
    )


def flat_scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the 40 features for the scoring listings.

    The table is written to ``<output_dir>/scoring_features``. If ``output_dir`` also contains a
    training table, the feature names and order must match.
    """
    output_dir = output_dir or generate_shared_path(spark, "flats")
    statistics = features.ScoringStatistics.fit(_train(spark, data_dir))
    features_df = statistics.features(_score(spark, data_dir))
    expected_features = list(features.FEATURE_COLUMNS)
    if is_write_complete(
        spark, training_path := join_path(output_dir, "training_features")
    ):
        expected_features = features.get_feature_names(
            spark.read.parquet(training_path)
        )
    require_same_features(expected_features, features.get_feature_names(features_df))
    return write_table(features_df, join_path(output_dir, "scoring_features"))


def flat_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold MAE of three baselines to benchmark models against.

    The baselines predict the median price of earlier folds, the street's mean price, and the
    street's price per square metre times the area.
    """
    history = features.PriceHistory.fit(_train(spark, data_dir))
    encoded = history.with_street_prices().where(f"fold > {WARM_UP_FOLD}")
    baselines = {
        "median": STREET_ENCODER.fallback_names.median,
        "street_mean": "street_price_mean",
        "street_area": "street_price_by_area",
    }
    return mae_by_model(encoded, PRICE, baselines, ["fold"]).withColumnRenamed(
        "model", "baseline"
    )


# Stored predictions from external models


def flat_fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the checkpointed fold predictions per listing and model.

    Only the latest checkpoint of each fold is used. ``n_folds`` counts the folds with a prediction.
    """
    return average_folds(_read_checkpoints(spark, data_dir))


def checkpoint_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold predictions still needed to complete a forecast from checkpoints.

    The result has one row per incomplete listing and model pair, with its missing fold numbers.
    """
    grid = FoldGrid(
        _read_checkpoints(spark, data_dir), list(STORED_WEIGHTS), STORED_FOLDS
    )
    return grid.gaps().selectExpr(
        ID,
        "model",
        "size(missing) AS n_missing",
        "array_join(cast(missing AS array<string>), ',') AS missing_folds",
    )


# Trained models


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt when testing restart recovery."""


def _simulate_failure(model: str) -> None:
    raise _SimulatedFailure(model)
