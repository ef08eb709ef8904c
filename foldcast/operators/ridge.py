"""Ridge regression on standardised numeric columns and one-hot encoded string columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.core.execution import (
    TooManyRowsError,
    collect_bounded,
    get_training_partition_count,
)
from foldcast.core.tables import InputError, create_local_table, materialize
from foldcast.functions.expressions import array_literal, quoted
from foldcast.operators.categories import (
    CategoryValues,
    category_cells,
    number_in_order,
)
from foldcast.operators.cells import string_columns, unpivot_columns
from foldcast.operators.mllib import sparse_vector

# MLlib's optimiser keeps about twenty vectors of this length in driver memory.
MAX_COEFFICIENTS = 20_000_000

# Coefficient limit for the direct solver, excluding the highest-cardinality categorical column.
MAX_DIRECT_COEFFICIENTS = 2048

# Number of rows a task converts to a dense matrix at a time.
_DENSE_ROWS = 2048

_SUMS_SCHEMA = "slot bigint, sums array<double>"
_COEFFICIENTS_SCHEMA = "slot bigint, coefficient double"


@dataclass(frozen=True)
class OneHotFeatures:
    """A sparse vector layout: non-constant numeric features, then one slot per category.

    Numeric features are scaled by their standard deviations, which are stored in ``spreads``.
    """

    spreads: Mapping[str, float]
    categorical: Sequence[str]
    slots: CategoryValues
    size: int

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> OneHotFeatures:
        """Compute population standard deviations and index all categories, without pooling any."""
        categorical = string_columns(train, columns)
        numeric_df = unpivot_columns(
            train, [name for name in columns if name not in categorical]
        )
        non_constant_df = (
            numeric_df.groupBy("column_name")
            .agg(F.stddev_pop("number"), F.expr("min(number) < max(number) AS varies"))
            .where("varies")
        )
        stddevs = dict(sorted(non_constant_df.drop("varies").collect()))

        col_position = F.array_position(
            array_literal(categorical, "string"), F.col("column_name")
        )
        categories_df = category_cells(train, categorical).distinct()
        sortable_df = categories_df.withColumn(
            "order", F.struct(col_position, "category")
        )
        slots_df = number_in_order(sortable_df, [], "order", "true").selectExpr(
            "column_name", "category", f"array(double(code + {len(stddevs)})) AS values"
        )
        slots_df = materialize(slots_df, "category-slots")
        return cls(
            stddevs,
            categorical,
            CategoryValues.of(slots_df),
            len(stddevs) + slots_df.count(),
        )

    def numbers(self) -> Column:
        """Return an array of the non-constant numeric features, scaled to unit variance."""
        scaled_sql = ", ".join(
            f"{quoted(name)} / {std!r}D" for name, std in self.spreads.items()
        )
        return F.expr(f"array({scaled_sql})").cast("array<double>")

    def widest(self) -> tuple[int, range]:
        """Return the index and slot range of the highest-cardinality categorical column, if any."""
        stats_df = self.slots.table.groupBy("column_name").agg(
            F.count("*"), F.min("values")[0]
        )
        stats = (
            (n, self.categorical.index(name), int(low))
            for name, n, low in stats_df.collect()
        )
        cardinality, col_index, start = max(stats, default=(0, 0, self.size))
        return col_index, range(start, start + cardinality)

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` vector, ignoring unseen categories. Numeric inputs cannot be null."""
        slots = F.array_compact("category_values").cast("array<int>")
        vector = sparse_vector(
            max(self.size, 1),
            F.concat(array_literal(range(len(self.spreads)), "int"), slots),
            F.concat(self.numbers(), F.array_repeat(F.lit(1.0), F.size(slots))),
        )
        encoded_df = self.slots.attach(df, self.categorical, F.lit(0))
        return encoded_df.withColumn("features", vector).drop("category_values")


class _RidgeSolution(NamedTuple):
    """The intercept, numeric feature slopes, and a table with one ``coefficient`` per ``slot``."""

    intercept: float
    slopes: Sequence[float]
    effects: DataFrame


@dataclass(frozen=True)
class RidgeModel:
    """A linear model that minimises the sum of squared errors plus an L2 penalty."""

    features: OneHotFeatures
    intercept: float
    slopes: Sequence[float]
    effects: CategoryValues

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        label_col: str,
        columns: Sequence[str],
        penalty: float = 1.0,
    ) -> RidgeModel:
        """Fit on ``train``, which must have no missing values. The intercept is not penalised."""
        if train.isEmpty():
            raise InputError("a linear model needs at least one training row")
        features = OneHotFeatures.fit(train, columns)
        wide_col_index, wide_slots = features.widest()
        if features.size - len(wide_slots) <= MAX_DIRECT_COEFFICIENTS:
            solution = _solve_directly(
                train, label_col, features, penalty, wide_col_index, wide_slots
            )
        else:
            solution = _solve_iteratively(train, label_col, features, penalty)
        slots_df = features.slots.table.withColumn("slot", F.expr("bigint(values[0])"))
        effects_df = slots_df.join(solution.effects, "slot").select(
            "column_name", "category", F.array("coefficient").alias("values")
        )
        effects = CategoryValues.of(materialize(effects_df, "category-effects"))
        return cls(features, solution.intercept, solution.slopes, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as column ``output_col``."""
        baseline = _dot(self.features.numbers(), self.slopes) + self.intercept
        pred = F.aggregate(
            F.array_compact("category_values"), baseline, lambda acc, x: acc + x
        )
        joined_df = self.effects.attach(df, self.features.categorical, F.lit(0))
        return joined_df.withColumn(output_col, pred).drop("category_values")


def _dot(values: Column, coefficients: Sequence[float]) -> Column:
    products = F.zip_with(
        values, array_literal(coefficients, "double"), lambda a, b: a * b
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _sum_by_slot(partial_sums_df: DataFrame) -> DataFrame:
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    return partial_sums_df.groupBy("slot").agg(total.alias("sums"))


def _solve_directly(
    train: DataFrame,
    label_col: str,
    features: OneHotFeatures,
    penalty: float,
    wide_col_index: int,
    wide_slots: range,
) -> _RidgeSolution:
    """Solve the normal equations, eliminating ``wide_slots`` with a Schur complement.

    ``wide_slots`` holds the categories of the highest-cardinality column. They are mutually
    exclusive, so each coefficient is the category's residual sum / (row count + penalty).
    Substituting these leaves a small system for the remaining (narrow) coefficients. Only that
    system is collected to the driver, and its size depends on neither the row count nor
    ``wide_slots``.

    Each row of the augmented design matrix holds the centred numeric features, the other columns'
    one-hot categories, a 1 for the intercept and the centred label.
    """
    n_numeric = len(features.spreads)
    n_narrow = features.size - len(wide_slots)
    width = n_narrow + 2
    means = train.agg(
        *(F.avg(quoted(name)) for name in (*features.spreads, label_col))
    ).first()
    scaled_means = np.array(means, float) / [*features.spreads.values(), 1]

    def to_record_batch(slots: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        lists = pa.FixedSizeListArray.from_arrays(sums.ravel(), width).cast(
            pa.list_(pa.float64())
        )
        return pa.record_batch({"slot": slots, "sums": lists})

    def to_matrix(lists: pa.Array) -> np.ndarray:
        return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)

    def build_design_matrix(batch: pa.RecordBatch) -> np.ndarray:
        design = np.zeros((batch.num_rows, width))
        design[:, [*range(n_numeric), -1]] = to_matrix(batch["numbers"]) - scaled_means
        design[:, n_narrow] = 1
        slots = to_matrix(batch["category_values"])
        is_narrow = (slots < wide_slots.start) | (slots >= wide_slots.stop)
        col_indices = np.where(
            slots < wide_slots.start, slots, slots - len(wide_slots)
        )[is_narrow]
        design[np.nonzero(is_narrow)[0], col_indices.astype(int)] = 1
        return design

    # Gram matrix rows use negative slots so they can share a table with the per-category sums.
    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, _DENSE_ROWS):
                chunk = batch.slice(start, _DENSE_ROWS)
                design = build_design_matrix(chunk)
                gram += design.T @ design
                slots, starts = np.unique(
                    chunk["slot"].fill_null(-1).to_numpy(), return_index=True
                )
                yield to_record_batch(
                    slots[slots >= 0], np.add.reduceat(design, starts)[slots >= 0]
                )
        yield to_record_batch(np.arange(-width, 0), gram)

    def compute_schur_update(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        update = np.zeros((width, width))
        for batch in filter(len, batches):
            sums = to_matrix(batch["sums"])
            update -= sums.T @ (sums / (sums[:, [n_narrow]] + penalty))
        yield to_record_batch(np.arange(-width, 0), update)

    encoded_df = features.slots.attach(train, features.categorical, F.lit(0)).select(
        F.get("category_values", wide_col_index).cast("bigint").alias("slot"),
        F.concat(
            features.numbers(), F.array(F.col(quoted(label_col)).cast("double"))
        ).alias("numbers"),
        "category_values",
    )
    partial_sums_df = encoded_df.sortWithinPartitions("slot").mapInArrow(
        compute_partial_sums, _SUMS_SCHEMA
    )
    sums_df = materialize(_sum_by_slot(partial_sums_df), "ridge-sums")
    wide_sums_df = sums_df.where("slot >= 0")
    reduced_df = sums_df.where("slot < 0").union(
        wide_sums_df.mapInArrow(compute_schur_update, _SUMS_SCHEMA)
    )
    equations = sorted(collect_bounded(_sum_by_slot(reduced_df), width, "equations"))
    system = np.array([row.sums for row in equations])[:-1]
    if not np.isfinite(system).all():
        raise InputError("a linear model needs finite numbers and labels in every row")

    penalties = np.diag([penalty] * n_narrow + [0])
    *narrow_coefs, offset = np.linalg.lstsq(system[:, :-1] + penalties, system[:, -1])[
        0
    ].tolist()
    slopes = narrow_coefs[:n_numeric]
    residual_sum = -_dot(F.col("sums"), [*narrow_coefs, offset, -1.0])
    wide_coefs_df = wide_sums_df.select(
        "slot", residual_sum / (F.col("sums")[n_narrow] + penalty)
    )
    narrow_slots = [*range(wide_slots.start), *range(wide_slots.stop, features.size)]
    narrow_coefs_df = create_local_table(
        train.sparkSession, zip(narrow_slots, narrow_coefs), _COEFFICIENTS_SCHEMA
    )
    intercept = float(offset + scaled_means[-1] - scaled_means[:-1] @ slopes)
    return _RidgeSolution(intercept, slopes, narrow_coefs_df.union(wide_coefs_df))


def _solve_iteratively(
    train: DataFrame, label_col: str, features: OneHotFeatures, penalty: float
) -> _RidgeSolution:
    """Fit with MLlib, which can handle multiple high-cardinality categorical columns."""
    if features.size > MAX_COEFFICIENTS:
        raise TooManyRowsError(f"expected at most {MAX_COEFFICIENTS} coefficients")
    n_rows, label_std = train.agg(F.count("*"), F.stddev_pop(label_col)).first()
    vectors_df = materialize(
        features.assemble(train).select(label_col, "features"), "ridge-vectors"
    )
    # MLlib averages the errors, and divides its penalty by the label's standard deviation.
    model = LinearRegression(
        labelCol=label_col,
        regParam=penalty * label_std / n_rows,
        standardization=False,
        maxIter=2000,
        tol=1e-10,
    ).fit(vectors_df.coalesce(get_training_partition_count(n_rows)))
    coefficients = model.coefficients.toArray().tolist()
    coefs_df = create_local_table(
        train.sparkSession, enumerate(coefficients), _COEFFICIENTS_SCHEMA
    )
    return _RidgeSolution(
        model.intercept, coefficients[: len(features.spreads)], coefs_df
    )
