"""Streaming jobs for flat listings and their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.storage import join_path, is_write_complete
from foldcast.core.tables import ID, write_table
from foldcast.operators.market_level import mean_over_preceding
from foldcast.operators.regression_metrics import absolute_error
from foldcast.plans.flats.features import (
    MARKET_LEVEL,
    MONTH,
    PRICE,
    SCORING_TABLE_COLUMNS,
    STREET,
    STREET_ENCODER,
    ScoringStatistics,
    with_month_index,
)
from foldcast.sources.schemas import BACKTESTS_SCHEMA, FLATS, to_ddl
from foldcast.sources.stored_tables import DELIVERY, AppendTable, MergeTable
from foldcast.streaming.job import StreamJob


class MarketLevelStream(StreamJob):
    """Maintains each month's listing count, mean price and market level over preceding months.

    A late-arriving listing changes the market level of every later month, so each batch writes the
    full monthly table. With only one row per month, the table stays small.
    """

    input_schema = to_ddl(FLATS.columns)
    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = (
            f"{MONTH} int, listings bigint, mean_price double, {MARKET_LEVEL} double"
        )
        self._months = AppendTable(spark, join_path(output_dir, "months"), schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        by_month = with_month_index(stream_df).groupBy(MONTH)
        return by_month.agg(
            F.count("*").alias("listings"), F.avg(PRICE).alias("mean_price")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        monthly_stats = batch_df.withColumn(
            MARKET_LEVEL, mean_over_preceding("mean_price", MONTH)
        )
        self._months.append(monthly_stats, batch_id)

    def result(self) -> DataFrame:
        return self._months.read(self._months.deliveries()[-1:]).drop(DELIVERY)


class StreetStatsStream(StreamJob):
    """Maintains each street's count and mean prices. Each batch upserts only changed streets."""

    input_schema = to_ddl(FLATS.columns)
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        names = STREET_ENCODER.names
        columns = {STREET: "bigint", names.n_values: "bigint"}
        schema = to_ddl(columns | dict.fromkeys((names.mean, names.per_unit), "double"))
        self._streets = MergeTable.upserting(
            spark, join_path(output_dir, "streets"), schema, [STREET]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        by_street = stream_df.dropna(subset=STREET).groupBy(STREET)
        return by_street.agg(*STREET_ENCODER.running_statistics())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._streets.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._streets.read()


class ScoringFeatureStream(StreamJob):
    """Appends the 40 features of each incoming listing to a table.

    The statistics are fitted on ``train`` on the first run and reloaded on restart, so a listing's
    features do not depend on when it arrives.
    """

    input_schema = to_ddl(FLATS.scoring_columns)

    def __init__(self, spark: SparkSession, output_dir: str, train: DataFrame) -> None:
        super().__init__(spark, output_dir)
        statistics_path = join_path(output_dir, "statistics")
        self._statistics = ScoringStatistics.load(spark, statistics_path)
        if self._statistics is None:
            ScoringStatistics.fit(train).save(statistics_path)
            self._statistics = ScoringStatistics.load(spark, statistics_path)
        self._features = AppendTable(
            spark, join_path(output_dir, "features"), to_ddl(SCORING_TABLE_COLUMNS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._features.append(self._statistics.features(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._features.read().drop(DELIVERY)


class ErrorMonitorStream(StreamJob):
    """Maintains each model's mean absolute error per listing month as its predictions arrive.

    Duplicates must be dropped however late they arrive, so the state store retains every
    (id, model) pair. Each batch looks up only its own keys. Prices are written sorted by ID on the
    first run, so that each batch scans only its own ID range.
    """

    input_schema = BACKTESTS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str, train: DataFrame) -> None:
        super().__init__(spark, output_dir)
        prices_path = join_path(output_dir, "prices")
        if not is_write_complete(spark, prices_path):
            prices = (
                with_month_index(train).select(ID, MONTH, PRICE).dropna(subset=PRICE)
            )
            write_table(prices.orderBy(ID), prices_path)
        self._prices = spark.read.parquet(prices_path)
        schema = f"model string, {MONTH} int, n_rows bigint, error double"
        self._errors = MergeTable.summing(
            spark, join_path(output_dir, "errors"), schema, ["model", MONTH]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset="pred").dropDuplicates([ID, "model"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            min_id, max_id = batch_df.agg(F.min(ID), F.max(ID)).first()
            error_totals = (
                batch_df.join(self._prices.where(F.col(ID).between(min_id, max_id)), ID)
                .groupBy("model", MONTH)
                .agg(F.count("*"), F.sum(absolute_error(PRICE, "pred")))
                .toDF("model", MONTH, "n_rows", "error")
            )
            self._errors.merge(error_totals, batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self._errors.read().selectExpr(
            "model", MONTH, "n_rows", "error / n_rows AS mae"
        )
