"""Named queries over the house tables in ``data_dir``.

Queries that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that train tree models accept a ``budget``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.storage import join_path, generate_shared_path
from foldcast.core.tables import ID, materialize, union_with_origin
from foldcast.functions.numeric import to_log_scale
from foldcast.operators import profiling
from foldcast.operators.lookup import lookup
from foldcast.operators.predictions import attach_labels
from foldcast.operators.regression_metrics import squared_error_report
from foldcast.operators.ridge import RidgeModel
from foldcast.plans.houses import features
from foldcast.plans.houses.features import FILL_RULES, LIVING_AREA, LOG_PRICE, PRICE
from foldcast.sources.inputs import read_table

HISTOGRAM_BINS = 100
GRID_BINS = 50
MEDIAN_RANK_ERROR = 0.001


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses_train")


def _score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses_score")


def _load_labelled_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    return features.with_labels(train, features.fit_outlier_rule(train))


# Exploration


def house_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of log prices, to check that the log scale suits a squared loss."""
    bins = profiling.histogram(
        _train(spark, data_dir), to_log_scale(F.col(PRICE)), HISTOGRAM_BINS
    )
    return bins.withColumnRenamed("n_rows", "houses")


def house_area_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of sales by living area and price.

    Unlike a scatter plot, it stays small enough to render regardless of the row count.
    """
    grid = profiling.density_grid(
        _train(spark, data_dir), LIVING_AREA, PRICE, GRID_BINS
    )
    return grid.toDF("area_bin", "price_bin", "houses")


def house_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature in the training and scoring tables to guide imputation and encoding.

    This reveals columns that have missing values, or are populated, in only one of the tables.
    """
    train = _train(spark, data_dir)
    return profiling.profile_columns(
        train, _score(spark, data_dir), features.get_feature_names(train)
    )


def house_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers excluded from training: very large houses with unusually low prices.

    Keeping them would bias the predictions for other large houses.
    """
    train = _train(spark, data_dir)
    return features.build_outlier_report(train, features.fit_outlier_rule(train))


# Labels and features


def house_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding outliers.

    On the log scale, a 10% error has the same weight for cheap and expensive houses.
    """
    return _load_labelled_houses(spark, data_dir).select(ID, PRICE, LOG_PRICE)


def house_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled house to the train or validation split.

    The split is deterministic and holds out exactly 20% of the rows, rounded up.
    """
    houses, holdout = features.split_labelled(_load_labelled_houses(spark, data_dir))
    return houses.select(
        ID, "split", F.lit(holdout.n_valid).cast("bigint").alias("n_valid")
    )


def house_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 derived features, column combinations that tree models are slow to learn.

    They are computed without imputation here, so nulls propagate.
    """
    houses = features.with_derived_features(_train(spark, data_dir))
    return houses.selectExpr(ID, *features.DERIVED_FEATURES)


def house_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 64 non-null model features for the labelled and scoring houses.

    Outliers and unlabelled training rows are dropped, and the imputer is fitted on the rest.
    """
    train = _load_labelled_houses(spark, data_dir).dropna(subset=LOG_PRICE).drop(PRICE)
    houses = union_with_origin(train, _score(spark, data_dir))
    return features.prepare_features(houses, features.fit_imputer(train))


# Imputation


def house_fill_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring houses with all missing values imputed.

    Fill values come from the training data only, so they do not depend on the scoring batch.
    """
    return features.fit_imputer(_train(spark, data_dir)).transform(
        _score(spark, data_dir)
    )


def house_fill_own_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing scoring values, using the medians from :func:`house_fill_remaining`.

    This suits batches whose distribution differs from the training data, but makes the imputed
    values depend on the batch.
    """
    imputer = features.fit_imputer(
        _train(spark, data_dir), replace(FILL_RULES, own_medians=True)
    )
    return imputer.transform(_score(spark, data_dir))


# Models


def house_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE and RMSLE of each external model over the houses it scored.

    RMSE is dominated by expensive houses, while RMSLE measures relative error.
    """
    predictions = read_table(spark, data_dir, "house_backtests")
    labelled_predictions = attach_labels(predictions, _train(spark, data_dir), PRICE)
    return squared_error_report(labelled_predictions, PRICE, "pred", ["model"])
