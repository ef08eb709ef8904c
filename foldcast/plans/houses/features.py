"""Label preparation and feature engineering for house sales."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.core.codegen import split_long_methods
from foldcast.core.tables import ID, InputError, materialize, require_columns
from foldcast.functions.expressions import parse_sql_expressions
from foldcast.functions.numeric import to_log_scale
from foldcast.operators.cells import string_columns
from foldcast.operators.imputation import NO_CATEGORY, FillRules, Imputer
from foldcast.operators.outliers import CheapOutliers
from foldcast.operators.splits import HoldoutSplit, train_and_valid
from foldcast.sources.schemas import HOUSES

PRICE = HOUSES.label
LOG_PRICE = "log_price"
LIVING_AREA = "gr_liv_area"

# All other columns in a house table are treated as features.
NON_FEATURES = (ID, PRICE, LOG_PRICE, "split")

HOLDOUT_FRACTION = 0.2
SEED = 42

# Outliers exceed this living area and sold below this fraction of the median price per square foot.
OUTLIER_MIN_AREA = 4000
OUTLIER_MAX_PRICE_RATIO = 0.5

# Categorical columns where a missing value means the house lacks the amenity.
NONE_FILL_COLUMNS = (
    "pool_qc",
    "misc_feature",
    "alley",
    "fence",
    "mas_vnr_type",
    "fireplace_qu",
    "garage_type",
    "garage_finish",
    "garage_qual",
    "garage_cond",
    "bsmt_qual",
    "bsmt_cond",
    "bsmt_exposure",
    "bsmt_fin_type1",
    "bsmt_fin_type2",
)

# Numeric columns where a missing value means the house lacks the amenity.
ZERO_FILL_COLUMNS = (
    "garage_yr_blt",
    "garage_area",
    "garage_cars",
    "bsmt_fin_sf1",
    "bsmt_fin_sf2",
    "bsmt_unf_sf",
    "total_bsmt_sf",
    "bsmt_full_bath",
    "bsmt_half_bath",
    "mas_vnr_area",
    "pool_area",
)

# Categorical columns that apply to every house, so missing values are imputed with the mode.
MODE_FILL_COLUMNS = (
    "electrical",
    "ms_zoning",
    "kitchen_qual",
    "exterior_1st",
    "exterior_2nd",
    "sale_type",
    "utilities",
)

FILL_RULES = FillRules(
    constants={
        **dict.fromkeys(NONE_FILL_COLUMNS, NO_CATEGORY),
        "functional": "Typ",
        **dict.fromkeys(ZERO_FILL_COLUMNS, 0.0),
    },
    modes=MODE_FILL_COLUMNS,
    group_medians={"lot_frontage": "neighborhood"},
)

_TOTAL_SF = "(total_bsmt_sf + first_flr_sf + second_flr_sf)"

# Null inputs produce 0 for the three flags and null elsewhere. Denominators are clamped to a
# minimum of 1 with "if", because "greatest" would also replace null with 1.
DERIVED_FEATURES = {
    "total_sf": _TOTAL_SF,
    "total_rooms": "tot_rms_abv_grd + bsmt_fin_sf1 / 100",
    "total_bath": "full_bath + bsmt_full_bath + (half_bath + bsmt_half_bath) / 2",
    "age": "yr_sold - year_built",
    "remod_age": "yr_sold - year_remod_add",
    "has_basement": "if(total_bsmt_sf > 0, 1, 0)",
    "has_garage": "if(garage_area > 0, 1, 0)",
    "has_fireplace": "if(fireplaces > 0, 1, 0)",
    "sf_per_room": "gr_liv_area / if(tot_rms_abv_grd < 1, 1, tot_rms_abv_grd)",
    "lot_area_per_sf": f"lot_area / if({_TOTAL_SF} < 1, 1, {_TOTAL_SF})",
    "qual_area": f"overall_qual * {_TOTAL_SF}",
    "qual_gr_liv_area": "overall_qual * gr_liv_area",
    "year_qual": "year_built * overall_qual / 100",
}

# Input columns required to compute the derived features.
_NAMES_IN_FORMULAS = set(re.findall(r"\w+", " ".join(DERIVED_FEATURES.values())))
REQUIRED_COLUMNS = (
    ID,
    *(name for name in HOUSES.columns if name in _NAMES_IN_FORMULAS),
)


def get_feature_names(houses: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return [name for name in houses.columns if name not in NON_FEATURES]


def get_categorical_features(houses: DataFrame) -> list[str]:
    """Return the names of the string feature columns."""
    return string_columns(houses, get_feature_names(houses))


def get_numeric_features(houses: DataFrame) -> list[str]:
    """Return the names of the non-string feature columns."""
    categorical = get_categorical_features(houses)
    return [name for name in get_feature_names(houses) if name not in categorical]


def fit_outlier_rule(train: DataFrame) -> CheapOutliers:
    """Fit the outlier rule for very large houses with a low price per square foot."""
    return CheapOutliers.fit(
        train, PRICE, LIVING_AREA, OUTLIER_MIN_AREA, OUTLIER_MAX_PRICE_RATIO
    )


def build_outlier_report(train: DataFrame, outlier_rule: CheapOutliers) -> DataFrame:
    """Return the outliers with their price per square foot and the overall median."""
    return outlier_rule.report(train).selectExpr(
        ID,
        LIVING_AREA,
        PRICE,
        "unit_price AS price_per_sf",
        "median_unit_price AS median_per_sf",
    )


def with_labels(train: DataFrame, outlier_rule: CheapOutliers) -> DataFrame:
    """Drop the outliers and add ``log_price``, which is null for a null or negative price."""
    return outlier_rule.drop(train).withColumn(LOG_PRICE, to_log_scale(F.col(PRICE)))


def split_labelled(houses: DataFrame) -> tuple[DataFrame, HoldoutSplit]:
    """Filter to houses with a non-null ``log_price`` and add the ``split`` column."""
    labelled = houses.where(F.col(LOG_PRICE).isNotNull())
    holdout = HoldoutSplit.fit(labelled, ID, HOLDOUT_FRACTION, SEED)
    return holdout.assign(labelled), holdout


def fit_imputer(train: DataFrame, rules: FillRules = FILL_RULES) -> Imputer:
    """Fit an imputer on all feature columns."""
    return Imputer.fit(train, get_feature_names(train), rules)


def with_derived_features(houses: DataFrame) -> DataFrame:
    """Add the 13 derived features: totals, ages, presence flags, ratios and interactions."""
    return houses.withColumns(parse_sql_expressions(DERIVED_FEATURES))


def prepare_features(houses: DataFrame, imputer: Imputer) -> DataFrame:
    """Impute missing values before adding the derived features, so that no feature is null."""
    return with_derived_features(imputer.transform(houses))


@dataclass(frozen=True)
class HoldoutTable:
    """Train/validation split of the labelled houses, with 64 non-null features and no outliers.

    Attributes:
        imputer: The imputer, fitted on the train split only.
        rows: The materialized rows of both splits.
    """

    outliers: CheapOutliers
    imputer: Imputer
    rows: DataFrame

    @classmethod
    def of(cls, houses: DataFrame) -> HoldoutTable:
        """Build the table from raw house sales.

        Takes three passes: fit the outlier rule and split, fit the imputer, then transform.
        """
        require_columns(houses, (*REQUIRED_COLUMNS, PRICE), "the training houses")
        split_long_methods(houses.sparkSession)
        prices = materialize(houses.select(ID, PRICE, LIVING_AREA), "house-prices")
        outlier_rule = fit_outlier_rule(prices)
        labelled, holdout = split_labelled(with_labels(prices, outlier_rule))
        if train_and_valid(labelled)[0].isEmpty():
            raise InputError("holdout training needs at least two houses with a price")

        labelled = holdout.assign(
            with_labels(houses, outlier_rule).dropna(subset=LOG_PRICE)
        )
        imputer = fit_imputer(train_and_valid(labelled)[0])
        features_df = with_derived_features(
            imputer.transform(labelled, like_training=True)
        )
        return cls(
            outlier_rule,
            imputer,
            materialize(features_df, "house-features", partition_by=["split"]),
        )
