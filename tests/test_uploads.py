"""Tests for CSV upload ingestion, using Python's CSV reader as the reference implementation."""

from __future__ import annotations

import csv
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foldcast.core.tables import create_local_table
from foldcast.functions.csv_text import split_fields, split_records
from foldcast.plans.uploads import queries
from foldcast.sources.schemas import DATASETS, FLATS, POSTS, UPLOADS_SCHEMA
from foldcast.sources.upload_files import load_new_files, read_lines
from foldcast.sources.uploads import UploadTable
from tests.helpers import assert_rows, read_records, to_tuples

NULL_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
    "#N/A",
    "<NA>",
}

# Python's reader ends a record at a bare carriage return, but our parser treats it as data.
BARE_CR_PLACEHOLDER = "\ue000"

csv.field_size_limit(10_000_000)


def split_header_and_records(body):
    text = re.sub("\r(?!\n)", BARE_CR_PLACEHOLDER, (body or "").removeprefix("\ufeff"))
    records = [
        [field.replace(BARE_CR_PLACEHOLDER, "\r") for field in record]
        for record in csv.reader(io.StringIO(text, newline=""))
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def is_integer(field, bits=64):
    limit = 2 ** (bits - 1)
    return bool(re.fullmatch("[+-]?[0-9]+", field)) and -limit <= int(field) < limit


def is_number(field):
    try:
        float(field)
    except ValueError:
        return False
    return set(field) <= set("0123456789+-.eE")


def parse_field(column_name, sql_type, field):
    """Parse a field as ``sql_type``, raising ``ValueError`` if it is invalid for its column."""
    if column_name == "list_date":
        match = re.fullmatch("[0-9]{4}-([0-9]{1,2})", field)
        if not (match and 1 <= int(match[1]) <= 12):
            raise ValueError(field)
    if field in NULL_MARKERS and column_name != "id":
        return None
    if sql_type == "string":
        return field
    if sql_type == "double" and is_number(field):
        return float(field)
    if sql_type != "double" and is_integer(field, 32 if sql_type == "int" else 64):
        return int(field)
    raise ValueError(field)


def reference_validate_records(upload):
    header, records = split_header_and_records(upload["body"])
    columns = DATASETS[upload["dataset"]].columns
    for record in records:
        if len(record) != len(header):
            yield "bad_shape", None
            continue
        fields = dict(zip(header, record))
        try:
            yield "accepted", [
                parse_field(c, sql_type, fields.get(c, ""))
                for c, sql_type in columns.items()
            ]
        except ValueError:
            yield "bad_value", None


def test_audit_counts_every_record(spark, any_dir):
    expected = []
    for upload in read_records(any_dir, "csv_files"):
        status_counts = Counter(
            status for status, _ in reference_validate_records(upload)
        )
        counts = [
            status_counts[name] for name in ("accepted", "bad_shape", "bad_value")
        ]
        expected.append((upload["file_id"], upload["dataset"], *counts))
    assert_rows(queries.csv_file_audit(spark, any_dir), expected)


def test_rejected_records_include_record_number_and_reason(spark, awkward_dir):
    expected = [
        (upload["file_id"], record_no, status)
        for upload in read_records(awkward_dir, "csv_files")
        for record_no, (status, _) in enumerate(
            reference_validate_records(upload), start=1
        )
        if status != "accepted"
    ]
    rejected_df = queries.csv_rejected_records(spark, awkward_dir)
    assert_rows(rejected_df.select("file_id", "record_no", "reason"), expected)


@pytest.mark.parametrize(
    ("dataset", "query"),
    [
        ("flats", queries.flat_csv_ingest),
        ("houses", queries.house_csv_ingest),
        ("posts", queries.post_csv_ingest),
    ],
)
def test_ingest_loads_exactly_the_accepted_records(spark, any_dir, dataset, query):
    expected = [
        (upload["file_id"], *values)
        for upload in read_records(any_dir, "csv_files")
        if upload["dataset"] == dataset
        for status, values in reference_validate_records(upload)
        if status == "accepted"
    ]
    ingested_df = query(spark, any_dir)
    assert ingested_df.dtypes == [
        ("file_id", "bigint"),
        *DATASETS[dataset].columns.items(),
    ]
    assert_rows(ingested_df, expected, tolerance=0)


def test_header_check(spark, any_dir):
    expected = []
    for upload in read_records(any_dir, "csv_files"):
        dataset = DATASETS[upload["dataset"]]
        header, _ = split_header_and_records(upload["body"])
        actual_cols = [name for name in header if name != dataset.label]
        expected_cols = list(dataset.scoring_columns)
        missing = sorted(set(expected_cols) - set(actual_cols))
        extra = sorted(set(actual_cols) - set(expected_cols))
        has_label = dataset.label in header
        expected.append(
            (
                upload["file_id"],
                has_label,
                ",".join(missing),
                ",".join(extra),
                actual_cols == expected_cols,
            )
        )
    assert_rows(queries.csv_header_check(spark, any_dir), expected)


def test_type_inference(spark, any_dir):
    expected = []
    for upload in read_records(any_dir, "csv_files"):
        header, records = split_header_and_records(upload["body"])
        for position, name in enumerate(header):
            fields = [
                record[position] for record in records if len(record) == len(header)
            ]
            non_null_fields = [field for field in fields if field not in NULL_MARKERS]
            if fields and all(map(is_integer, fields)):
                sql_type = "bigint"
            else:
                sql_type = (
                    "double" if all(map(is_number, non_null_fields)) else "string"
                )
            counts = len(non_null_fields), len(fields) - len(non_null_fields)
            expected.append((upload["file_id"], position + 1, name, sql_type, *counts))
    assert_rows(queries.csv_type_inference(spark, any_dir), expected)


def test_random_fields_round_trip_through_csv(spark):
    rng = random.Random(11)

    def generate_field():
        return "".join(rng.choices('a7 ,"\n\r\\é🔥', k=rng.randrange(5)))

    files = [
        [[generate_field() for _ in range(n_cols)] for _ in range(6)]
        for n_cols in [1, 2, 3, 4] * 50
    ]
    bodies = []
    for records in files:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerows(records)
        bodies.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    split_expr = F.transform(split_records("body"), split_fields)
    assert to_tuples(
        create_local_table(spark, zip(bodies), "body string").select(split_expr)
    ) == list(zip(files))


def test_load_new_quarantines_rejected_records_and_skips_loaded_files(spark, tmp_path):
    # Synthetic files with deliberately malformed records.
    original = (
        1,
        "flats",
        "a.csv",
        "id,list_date,area\n1,2012-2,54\n2,2012-2\n3,2012-2,big\n",
    )
    all_invalid = (2, "flats", "b.csv", "id,list_date\n,2012-2\n")
    reupload = (3, *original[1:])
    table = UploadTable(spark, str(tmp_path), FLATS)
    for uploads in (
        [original, all_invalid],
        [original, all_invalid],
        [original, all_invalid, reupload],
    ):
        table.load_new(spark.createDataFrame(uploads, UPLOADS_SCHEMA))

    assert_rows(
        table.accepted().select("file_id", "id", "area"), [(1, 1, 54.0), (3, 1, 54.0)]
    )
    assert_rows(
        table.quarantine().where("file_id < 3"),
        [
            (1, 2, "bad_shape", None, "2,2012-2"),
            (1, 3, "bad_value", "area", "3,2012-2,big"),
            (2, 1, "bad_value", "id", ",2012-2"),
        ],
    )


def test_files_on_storage_load_as_uploads(spark, tmp_path):
    # Synthetic posts. A quote inside an unquoted field must not merge its record with the next.
    (tmp_path / "a.csv").write_bytes(
        b'text,id\r\n"two\r\nlines",1\r\n5" of rain,2\r\nlast,3'
    )
    table = UploadTable(spark, str(tmp_path / "table"), POSTS)
    load_new_files(spark, str(tmp_path / "*.csv"), table)
    expected = [(1, "two\r\nlines"), (2, '5" of rain'), (3, "last")]
    assert_rows(table.accepted().select("id", "text"), expected)


def test_file_is_reloaded_only_when_content_changes(spark, tmp_path):
    table = UploadTable(spark, str(tmp_path / "table"), FLATS)
    for record in ("1,2012-2", "1,2012-2", "2,2012-3"):
        (tmp_path / "today.csv").write_text(f"id,list_date\n{record}\n")
        load_new_files(spark, str(tmp_path / "*.csv"), table)
    assert_rows(table.accepted().select("id"), [(1,), (2,)])


def test_split_file_reads_match_whole_file_reads(spark, sample_dir, tmp_path):
    uploads = [
        u for u in read_records(sample_dir, "csv_files") if u["dataset"] == "flats"
    ]
    # A synthetic file that is not splittable because it has a multiline quoted field.
    uploads.append(
        {**uploads[0], "file_id": -1, "body": 'id,list_date,note\n1,2012-2,"a\nb"\nx\n'}
    )
    for upload in uploads:
        (tmp_path / f"{upload['file_id']}.csv").write_bytes(
            (upload["body"] or "").encode()
        )
    whole_table, split_table = (
        UploadTable(spark, str(tmp_path / name), FLATS) for name in ("whole", "split")
    )
    whole_table.load(spark.createDataFrame(uploads, UPLOADS_SCHEMA))

    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        load_new_files(spark, str(tmp_path / "*.csv"), split_table)
        assert (
            not read_lines(spark, str(tmp_path / "*.csv")).where("block > 0").isEmpty()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        split_table.accepted().drop("file_id"), whole_table.accepted().drop("file_id")
    )
    assert_rows(
        split_table.quarantine().drop("file_id"),
        whole_table.quarantine().drop("file_id"),
    )
