"""The 40 features of a flat listing. Price-derived features use only past data to avoid leakage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.execution import run_concurrently
from foldcast.core.storage import join_path, is_write_complete
from foldcast.core.tables import (
    ID,
    InputError,
    materialize,
    require_columns,
    write_table,
)
from foldcast.functions.expressions import parse_sql_expressions
from foldcast.functions.months import (
    is_year_month,
    month_index,
    extract_month,
    extract_year,
)
from foldcast.operators.market_level import MonthlyMeans
from foldcast.operators.target_encoding import (
    FoldEncoding,
    StatisticNames,
    TargetEncoder,
    TargetEncoding,
)
from foldcast.operators.time_folds import TimeFolds
from foldcast.sources.schemas import FLATS, KEYWORD_FLAGS

PRICE = FLATS.label
STREET = "street_id"
MONTH = "year_month_idx"
MARKET_LEVEL = "market_price_past"

N_FOLDS = 5

STREET_ENCODER = TargetEncoder(
    key=STREET,
    target=PRICE,
    units="area",
    names=StatisticNames(
        "street_price_mean",
        "street_price_median",
        "street_price_per_sqm",
        "street_count",
    ),
)

DATE_FEATURES = ("year", "month", MONTH, "months_from_start")

MEASUREMENTS = (
    "build_tech",
    "floor_no",
    "area",
    "rooms",
    "balcon",
    "metro_dist",
    "g_lift",
    "n_photos",
)

# Row-level features. Interaction features are null if an input is null or the divisor is zero.
_INTERACTION_FEATURES = {
    "area_x_rooms": "area * rooms",
    "floor_per_area": "try_divide(floor_no, area)",
    "rooms_per_area": "try_divide(rooms, area)",
    "area_per_room": "try_divide(area, rooms)",
}
_COUNT_FEATURES = {
    "kw_sum": " + ".join(f"coalesce({flag}, 0)" for flag in KEYWORD_FLAGS),
    "build_tech_missing": "int(build_tech IS NULL)",
    "metro_dist_missing": "int(metro_dist IS NULL)",
    "g_lift_missing": "int(g_lift IS NULL)",
}
ROW_FEATURES = _INTERACTION_FEATURES | _COUNT_FEATURES

STREET_FEATURES = {
    "street_price_mean": "double",
    "street_price_median": "double",
    "street_price_per_sqm": "double",
    "street_count": "bigint",
    "street_price_by_area": "double",
}

# The model's features in order, with their types. The street is categorical, all others numeric.
FEATURE_COLUMNS = {
    STREET: "bigint",
    **dict.fromkeys(DATE_FEATURES, "int"),
    **dict.fromkeys(MEASUREMENTS, "double"),
    **dict.fromkeys(_INTERACTION_FEATURES, "double"),
    **dict.fromkeys(_COUNT_FEATURES, "int"),
    **STREET_FEATURES,
    MARKET_LEVEL: "double",
    **dict.fromkeys(KEYWORD_FLAGS, "int"),
}
SCORING_TABLE_COLUMNS = {ID: "bigint"} | FEATURE_COLUMNS

# Feature table columns that are not model inputs.
NON_FEATURES = (ID, "fold", PRICE)


def validate_list_dates(listings: DataFrame, description: str) -> None:
    """Raise :class:`InputError` if any ``list_date`` is not a valid year-month."""
    malformed = (
        listings.where(~is_year_month(F.col("list_date")))
        .select(ID, "list_date")
        .first()
    )
    if malformed is not None:
        raise InputError(
            f"{description} hold the malformed list_date {malformed[1]!r}, id {malformed[0]}"
        )


def with_month_index(listings: DataFrame) -> DataFrame:
    """Add the month index."""
    return listings.withColumn(MONTH, month_index("list_date"))


def with_folds(train: DataFrame, n_folds: int = N_FOLDS) -> tuple[DataFrame, TimeFolds]:
    """Return the listings with month index and fold columns, along with the fitted folds."""
    listings = with_month_index(train)
    folds = TimeFolds.fit(listings, MONTH, n_folds)
    return folds.assign(listings, MONTH), folds


def fit_monthly_means_and_folds(
    train: DataFrame, n_folds: int = N_FOLDS
) -> tuple[MonthlyMeans, TimeFolds]:
    """Compute the monthly mean prices and the time folds in a single pass."""
    market = MonthlyMeans.fit(with_month_index(train), MONTH, PRICE)
    return market, TimeFolds.over(market.months, n_folds)


def with_base_features(listings: DataFrame, first_month: int | None) -> DataFrame:
    """Add date and row features. Month offsets are relative to the training ``first_month``."""
    month_idx = month_index("list_date")
    date_exprs = (
        extract_year("list_date"),
        extract_month("list_date"),
        month_idx,
        month_idx - F.lit(first_month),
    )
    return listings.withColumns(
        dict(zip(DATE_FEATURES, date_exprs)) | parse_sql_expressions(ROW_FEATURES)
    )


def _with_street_estimate(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "street_price_by_area", F.expr("street_price_per_sqm * area")
    )


def with_street_prices(
    listings: DataFrame, street_encoding: TargetEncoding
) -> DataFrame:
    """Add the target-encoded street features to unlabelled listings."""
    return _with_street_estimate(street_encoding.transform(listings))


@dataclass(frozen=True)
class PriceHistory:
    """Training listings with their fold assignments and historical price statistics per fold."""

    listings: DataFrame
    market: MonthlyMeans
    folds: TimeFolds
    streets: FoldEncoding

    @classmethod
    def fit(
        cls, train: DataFrame, n_folds: int = N_FOLDS, for_scoring: bool = False
    ) -> PriceHistory:
        """Fit the price statistics. ``for_scoring`` adds scoring statistics in the same passes.

        One aggregation by street and month yields the folds, the market level and the row counts
        used to choose query plans. Only the medians require another scan of the listings.
        """
        street_months = (
            with_month_index(train)
            .groupBy(STREET, MONTH)
            .agg(
                F.count("*").alias("count"),
                F.count(PRICE).alias("n_values"),
                F.sum(PRICE).alias("total"),
            )
        )
        street_months = materialize(street_months, "street-months")
        market = MonthlyMeans.from_sums(street_months, MONTH)
        folds = TimeFolds.over(market.months, n_folds)
        listings = folds.assign(with_month_index(train), MONTH)
        encoding = STREET_ENCODER.fit_folds(
            listings, folds, folds.assign(street_months, MONTH), for_scoring
        )
        return cls(
            listings, market, folds, encoding.stored() if for_scoring else encoding
        )

    def with_street_prices(self) -> DataFrame:
        """Return the listings with street features computed from earlier folds."""
        return _with_street_estimate(self.streets.transform(self.listings))

    def training_features(self) -> DataFrame:
        """Return ``id``, ``fold``, ``price`` and the features of each listing."""
        df = with_base_features(self.with_street_prices(), self.market.first_month)
        df = self.market.level_before_fold(df, self.folds, MARKET_LEVEL)
        return df.selectExpr(*NON_FEATURES, *FEATURE_COLUMNS)

    def scoring_statistics(self) -> ScoringStatistics:
        """Return statistics over all listings. Requires a history fitted with ``for_scoring``."""
        return ScoringStatistics(self.market, self.streets.of_all_rows())


def training_features(
    train: DataFrame, n_folds: int = N_FOLDS
) -> tuple[DataFrame, TimeFolds]:
    """Return the training table (``id``, ``fold``, ``price`` and features) and the folds."""
    require_columns(train, FLATS.columns, "the training listings")
    history = PriceHistory.fit(train, n_folds)
    return history.training_features(), history.folds


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the feature column names of a training or scoring table, in order."""
    return [name for name in df.columns if name not in NON_FEATURES]


@dataclass(frozen=True)
class ScoringStatistics:
    """The training set statistics needed to compute features for new listings."""

    market: MonthlyMeans
    streets: TargetEncoding

    @classmethod
    def fit(cls, train: DataFrame) -> ScoringStatistics:
        """Compute monthly means, street statistics and fallbacks from all training listings."""
        require_columns(train, FLATS.columns, "the training listings")
        fit_tasks = [
            lambda: fit_monthly_means_and_folds(train)[0],
            lambda: STREET_ENCODER.fit(train),
        ]
        return cls(*run_concurrently(train.sparkSession, fit_tasks))

    def features(self, listings: DataFrame) -> DataFrame:
        """Return ``id`` and the features, computed independently for each listing."""
        require_columns(listings, FLATS.scoring_columns, "the scoring listings")
        df = with_street_prices(listings, self.streets)
        df = with_base_features(df, self.market.first_month)
        return self.market.level_as_of(df, MARKET_LEVEL).selectExpr(
            ID, *FEATURE_COLUMNS
        )

    def save(self, path: str) -> None:
        """Save the statistics. The month table is written last and marks the save as complete."""
        write_table(self.streets.by_key, join_path(path, "streets"))
        write_table(self.streets.overall, join_path(path, "fallbacks"))
        write_table(self.market.table.coalesce(1), join_path(path, "months"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoringStatistics | None:
        """Load saved statistics, or return ``None`` if the save is missing or incomplete."""
        table_paths = [
            join_path(path, name) for name in ("streets", "fallbacks", "months")
        ]
        if not all(is_write_complete(spark, table_path) for table_path in table_paths):
            return None
        streets, fallbacks, months = map(spark.read.parquet, table_paths)
        encoding = TargetEncoding(STREET_ENCODER, streets, streets.count(), fallbacks)
        return cls(MonthlyMeans(months, MONTH), encoding)
