"""Copies of the sample tables with edge cases injected, within each table's constraints.

All texts and files in this module are synthetic test data and are intentionally corrupted.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "?!#@",
    "a",
    "a b c",
    "go go go go",
    "Fire &amp; smoke!! @News #Wild_Fire http://t-co/a?b=1 ok?",
    "&amp;lt; &AMP; &lt;b&gt;",
    "http:// www. https://x\u00a0next http://t\nco/x",
    "#café @éa#tag ##double #_ #２ x²",
    "tab\tline\nbreak\r\nwide\u3000thin\u2009next\u0085zero\u200bwidth",
    "🔥🔥 пожар 火事 𝐀𝐁",
    "x" * 3000 + " tail",
    "many words " * 2000 + "finally",
]

EDGE_CASE_KEYWORDS = [
    None,
    "",
    " ",
    "%20",
    "Ash%20Cloud",
    "a%2Cb",
    "É🔥 x",
    "\u00a0pad\u3000",
    "$1\\",
]

EDGE_CASE_CATEGORIES = [None, "", "None", "none", " ", "Ünï", "\uff5e", "😀", "a,b"]

EDGE_CASE_MODELS = ["A", "a ", "", "01", "a/b=c%", "modèle"]

EDGE_CASE_FILES = [
    ("flats", None),
    ("flats", ""),
    ("flats", "\ufeff"),
    ("flats", "\r\n\n"),
    ("flats", "id,list_date"),
    ("flats", "list_date,area\n2012-2,3\n"),
    ("flats", "id,area\n1,3\n"),
    (
        "flats",
        '\ufeff"id","list_date"\r\n\r\n"1","2012-02"\r\n \r\n""\r\n2,2012-13\r\n3,12-1',
    ),
    (
        "flats",
        "\narea,ID,id,list_date,kw1,\n"
        ".5,x,+1,2012-2,-0,\n5.,x,-2,0001-01,2147483647,\n1E-2,x,003,2012-10,NA,\n"
        '1,x,4,2012-2,2147483648,\n1,x,5,2012-2,1.0,\n" 1",x,6,2012-2,1,\n"1\n",x,7,2012-2,1,\n'
        "1d,x,8,2012-2,1,\nInfinity,x,9,2012-2,1,\n٣,x,10,2012-2,1,\n.,x,11,2012-2,1,\n"
        "1,x,9223372036854775807,2012-2,1,\n1,x,9223372036854775808,2012-2,1,\n"
        '1,x,12,"2012-2\n",1,',
    ),
    (
        "houses",
        'sale_price,id,alley, fence\n1e5,1,None,x\n,2,"a, ""b"" ",x\nnan,3,na,x\n1,NULL,a,x\n',
    ),
    (
        "posts",
        'id,text,target\n1,"two\r\n\r\nlines",1\n2,"""",0\n3,"\\",\n4,lone\rreturn,1\n5,"NA",0\n'
        '6,"a"",""b",1\nid,text,target\n7,"'
        + 'long ""text"", ' * 20_000
        + '",1\n8,short\n9,a,1,b',
    ),
]

Rows = list[dict]


def _corrupt_values(
    rows: Rows, schema: pa.Schema, skip_cols: set[str], rng: random.Random
) -> None:
    for field in schema:
        if field.name in skip_cols:
            continue
        if pa.types.is_floating(field.type):
            choices = [None, NAN, NAN, 0.0, -3.5, 0.25]
        else:
            choices = EDGE_CASE_CATEGORIES if pa.types.is_string(field.type) else [None]
        for row in rng.sample(rows, len(rows) // 12):
            row[field.name] = rng.choice(choices)


def _corrupt_flats(rows: Rows, schema: pa.Schema, rng: random.Random) -> Rows:
    for row in rng.sample(rows, len(rows) // 3):
        row["street_id"] = -7
    _corrupt_values(rows, schema, {"id", "list_date"}, rng)
    for row in rows:
        if "price" in row and row["list_date"] in (
            "2009-3",
            "2009-03",
            "2010-11",
            "2012-11",
        ):
            row["price"] = rng.choice([None, NAN])
    return rows


def _corrupt_houses(rows: Rows, schema: pa.Schema, rng: random.Random) -> Rows:
    for row in rng.sample(rows, len(rows) // 3):
        row["neighborhood"] = "Centre"
    _corrupt_values(
        rows,
        schema,
        {"id", "lot_area"} if "sale_price" in schema.names else {"id"},
        rng,
    )
    for row in rows[:4]:
        row["gr_liv_area"] = 9000.0
    for row in rows:
        row["utilities"] = None
    return rows


def _corrupt_posts(rows: Rows, schema: pa.Schema, rng: random.Random) -> Rows:
    for row, text in zip(rows, EDGE_CASE_TEXTS * 2):
        row["text"] = text
    for row, keyword in zip(rows, EDGE_CASE_KEYWORDS * 4):
        row["keyword"] = keyword
    return rows


def _log(*keys: str) -> Callable[[Rows, pa.Schema, random.Random], Rows]:
    """Build a corruptor for a table whose rows with equal ``keys`` must remain exact duplicates."""

    def corrupt(rows: Rows, schema: pa.Schema, rng: random.Random) -> Rows:
        value_col = next(
            name
            for name in ("pred", "probability", "valid_loss")
            if name in schema.names
        )
        edge_values = (
            [None, NAN]
            if value_col == "valid_loss"
            else [None, NAN, -0.5, 0.0, 0.29, 0.57, 1.5]
        )
        for row in rng.sample(rows, len(rows) // 15):
            row[value_col] = rng.choice(edge_values)
        if "model" in schema.names:
            rows += [
                row | {"model": m}
                for m in EDGE_CASE_MODELS
                for row in rng.sample(rows, 3)
            ]
            rows.append(rows[0] | {"id": -1, "model": "unknown ids only"})
        if "saved_at" in schema.names:
            rows.append(rows[1] | {"fold": 6})
            rows.append(
                rows[2]
                | {"saved_at": rows[2]["saved_at"] + timedelta(99), value_col: NAN}
            )
        if "task" in schema.names:
            rows.append(rows[0] | {"run_id": -1, value_col: NAN})
        rows = list({tuple(row[key] for key in keys): row for row in rows}.values())
        return rows + [rows[5]] * (len(rows) // 2)

    return corrupt


def _add_edge_case_files(rows: Rows, schema: pa.Schema, rng: random.Random) -> Rows:
    return rows + [
        {
            "file_id": -index,
            "dataset": dataset,
            "file_name": "strange.csv",
            "body": body,
        }
        for index, (dataset, body) in enumerate(EDGE_CASE_FILES)
    ]


CORRUPTORS_BY_TABLE = {
    "flats_train": _corrupt_flats,
    "flats_score": _corrupt_flats,
    "houses_train": _corrupt_houses,
    "houses_score": _corrupt_houses,
    "posts_train": _corrupt_posts,
    "posts_score": _corrupt_posts,
    "flat_backtests": _log("id", "model"),
    "house_backtests": _log("id", "model"),
    "post_backtests": _log("id", "model"),
    "flat_checkpoints": _log("id", "model", "fold", "saved_at"),
    "loss_logs": _log("run_id", "iter"),
    "csv_files": _add_edge_case_files,
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write a corrupted copy of every table, with rows in random order."""
    for name, corrupt in CORRUPTORS_BY_TABLE.items():
        rng = random.Random(name)
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = corrupt(table.to_pylist(), table.schema, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Write an empty copy of every table, preserving its schema."""
    for name in CORRUPTORS_BY_TABLE:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
