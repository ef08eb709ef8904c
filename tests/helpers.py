"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import contextlib
import csv
import io
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a table without Spark, converting NaN to ``None``."""
    records = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    return [
        {name: None if _is_nan(v) else v for name, v in row.items()} for row in records
    ]


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, exposing each Parquet file in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows of a table as plain tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = (
        to_tuples(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    expected_rows.sort(key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert rows_match, f"found {row}, expected {tuple(expected_row)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_timestamp(expected_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col == expected_col, name


def read_csv_folder(csv_dir: Path, delimiter: str = ",") -> list[dict[str, str]]:
    """Read the part files in a CSV output directory without Spark."""
    return [
        row
        for part in sorted(csv_dir.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines(), delimiter=delimiter)
    ]


def read_report(output_dir: Path, name: str) -> list[dict]:
    """Read a job's JSON report without Spark."""
    part_files = sorted((output_dir / "reports" / name).glob("part-*"))
    return [
        json.loads(line)
        for part in part_files
        for line in part.read_text().splitlines()
    ]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a DataFrame to pandas for assertions that are easier to write locally."""
    return df.toArrow().to_pandas()


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    """Return Spearman's rank correlation."""
    return x.rank().corr(y.rank())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _wait_for_listener_bus(spark: SparkSession) -> None:
    """Wait for the listener bus to drain, so that all completed work has been recorded."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()


@contextlib.contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including intermediate writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        _wait_for_listener_bus(spark)
        latest = status_store.executionsList(
            max(status_store.executionsCount() - 1, 0), 1
        )
        return 0 if latest.isEmpty() else latest.head().executionId() + 1

    start_id = get_next_execution_id()
    yield plans
    executions = (
        status_store.execution(i) for i in range(start_id, get_next_execution_id())
    )
    plans += [
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    ]


def count_table_scans(table_name: str, plans: Iterable[str]) -> int:
    """Count the file scans of a table across the given physical plans."""
    count = 0
    for plan in plans:
        plan_tree = plan.partition("\n\n")[0].partition("== Initial Plan ==")[0]
        scan_ids = re.findall(
            rf"\((\d+)\) Scan \w+ ?\n(?:.+\n)*?Location: .*{table_name}", plan
        )
        count += sum(f"({scan_id})" in plan_tree for scan_id in scan_ids)
    return count


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of input records read by its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    _wait_for_listener_bus(spark)
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    # In long sessions Spark evicts skipped stages first, even recent ones. They read no input.
    retained_stages = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )
    executed_ids = [
        stage.stageId for stage in retained_stages if stage.numCompletedTasks
    ]
    return sum(
        jvm_context.statusStore().lastStageAttempt(i).inputRecords()
        for i in executed_ids
    )
