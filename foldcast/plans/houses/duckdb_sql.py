"""DuckDB SQL reference implementations of the house queries, used by the tests."""

from __future__ import annotations

from collections.abc import Iterable

from foldcast.plans.houses.features import (
    ZERO_FILL_COLUMNS,
    NONE_FILL_COLUMNS,
    MODE_FILL_COLUMNS,
)
from foldcast.sources.schemas import HOUSES

_FEATURES = [name for name in HOUSES.scoring_columns if name != "id"]
_CATEGORICAL_FEATURES = [name for name in _FEATURES if HOUSES.columns[name] == "string"]
_NUMERIC_FEATURES = [name for name in _FEATURES if name not in _CATEGORICAL_FEATURES]
_NAN_TO_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in _NUMERIC_FEATURES
)


def _union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def _median_sql(column: str, table: str = "train") -> str:
    return f"(SELECT coalesce(median({column}), 0) FROM {table})"


def _get_fill_rule(column: str, table: str = "train") -> tuple[str, str]:
    """Return a column's imputation strategy and the SQL expression for its fill value."""
    if column in MODE_FILL_COLUMNS:
        mode_sql = f"""SELECT {column} FROM {table} WHERE {column} IS NOT NULL
                   GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"""
        return "mode", f"coalesce(({mode_sql}), 'None')"
    if column in _CATEGORICAL_FEATURES:
        return "constant", "'Typ'" if column == "functional" else "'None'"
    return (
        ("constant", "0::DOUBLE")
        if column in ZERO_FILL_COLUMNS
        else ("median", _median_sql(column, table))
    )


def _neighborhood_frontage_sql(table: str = "train") -> str:
    return f"(SELECT median(lot_frontage) FROM {table} t WHERE t.neighborhood = h.neighborhood)"


def _impute_columns_sql(columns: Iterable[str], table: str = "train") -> str:
    def build_coalesce_args(column: str) -> str:
        group_median = (
            [_neighborhood_frontage_sql(table)] if column == "lot_frontage" else []
        )
        return ", ".join(
            [f"h.{column}", *group_median, _get_fill_rule(column, table)[1]]
        )

    return ", ".join(
        f"coalesce({build_coalesce_args(name)}) AS {name}" for name in columns
    )


_WITH_HOUSES = f"""
WITH train AS (
    SELECT * REPLACE ({_NAN_TO_NULL}, if(isnan(sale_price), NULL, sale_price) AS sale_price)
    FROM houses_train),
score AS (SELECT * REPLACE ({_NAN_TO_NULL}) FROM houses_score),
houses AS (
    SELECT 'train' AS origin, * EXCLUDE (sale_price) FROM train
    UNION ALL BY NAME SELECT 'score' AS origin, * FROM score),
outliers AS (
    SELECT id, gr_liv_area, sale_price, sale_price / nullif(gr_liv_area, 0) AS price_per_sf,
           median(sale_price / nullif(gr_liv_area, 0)) OVER () AS median_per_sf
    FROM train QUALIFY gr_liv_area > 4000 AND price_per_sf < median_per_sf / 2),
labelled AS (
    SELECT *, CASE WHEN sale_price >= 0 THEN ln(1 + sale_price) END AS log_price
    FROM train ANTI JOIN outliers USING (id))
"""

_DERIVED_FEATURES = """
    total_bsmt_sf + first_flr_sf + second_flr_sf AS total_sf,
    tot_rms_abv_grd + bsmt_fin_sf1 / 100 AS total_rooms,
    full_bath + bsmt_full_bath + (half_bath + bsmt_half_bath) / 2 AS total_bath,
    yr_sold - year_built AS age,
    yr_sold - year_remod_add AS remod_age,
    coalesce(total_bsmt_sf > 0, false)::INT AS has_basement,
    coalesce(garage_area > 0, false)::INT AS has_garage,
    coalesce(fireplaces > 0, false)::INT AS has_fireplace,
    CASE WHEN tot_rms_abv_grd IS NOT NULL THEN gr_liv_area / greatest(tot_rms_abv_grd, 1) END
        AS sf_per_room,
    CASE WHEN total_sf IS NOT NULL THEN lot_area / greatest(total_sf, 1) END AS lot_area_per_sf,
    overall_qual * total_sf AS qual_area,
    overall_qual * gr_liv_area AS qual_gr_liv_area,
    year_built * overall_qual / 100 AS year_qual"""

HOUSE_PRICE_HISTOGRAM = f"""{_WITH_HOUSES},
logs AS (SELECT ln(1 + sale_price) AS v FROM train WHERE sale_price >= 0),
span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM logs HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, low + (high - low) / 100 * bin AS lower_edge,
           if(bin = 99, high, low + (high - low) / 100 * (bin + 1)) AS upper_edge
    FROM (SELECT *, unnest(range(100)) AS bin FROM span))
SELECT bins.*, count(v) AS houses
FROM bins LEFT JOIN logs ON v >= lower_edge AND (v < upper_edge OR bin = 99)
GROUP BY ALL"""


def _grid_bin_sql(column: str) -> str:
    value_range = f"nullif(max({column}) OVER () - min({column}) OVER (), 0)"
    return f"least(coalesce(floor(50 * ({column} - min({column}) OVER ()) / {value_range}), 0), 49)::INT"


HOUSE_AREA_PRICE_GRID = f"""{_WITH_HOUSES}
SELECT area_bin, price_bin, count(*) AS houses
FROM (SELECT {_grid_bin_sql("gr_liv_area")} AS area_bin, {_grid_bin_sql("sale_price")} AS price_bin
      FROM train WHERE gr_liv_area IS NOT NULL AND sale_price IS NOT NULL)
GROUP BY ALL"""

HOUSE_COLUMN_PROFILE = _WITH_HOUSES + _union_all(
    f"""SELECT '{table}' AS origin, '{name}' AS column_name,
               '{"categorical" if name in _CATEGORICAL_FEATURES else "numeric"}' AS kind, count(*) AS n_rows,
               count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct
        FROM {table}""" for table in ("train", "score") for name in _FEATURES
)

HOUSE_OUTLIERS = f"{_WITH_HOUSES} SELECT * FROM outliers"

HOUSE_TRAINING_LABELS = f"{_WITH_HOUSES} SELECT id, sale_price, log_price FROM labelled"

HOUSE_DERIVED_FEATURES = f"{_WITH_HOUSES} SELECT id, {_DERIVED_FEATURES} FROM train"

HOUSE_FEATURE_TABLE = f"""{_WITH_HOUSES},
usable AS (SELECT * EXCLUDE (sale_price) FROM labelled WHERE log_price IS NOT NULL)
SELECT *, {_DERIVED_FEATURES}
FROM (SELECT origin, id, {_impute_columns_sql(_FEATURES, "usable")}, log_price
      FROM (SELECT 'train' AS origin, * FROM usable
            UNION ALL BY NAME SELECT 'score' AS origin, * FROM score) h)"""

_CATEGORY_COUNTS = _union_all(
    f"""SELECT '{name}' AS column_name, coalesce({name}, 'None') AS category,
               count(*) FILTER (origin = 'train') AS train_rows,
               count(*) FILTER (origin = 'score') AS score_rows
        FROM houses GROUP BY category""" for name in _CATEGORICAL_FEATURES
)

HOUSE_CATEGORY_CODES = f"""{_WITH_HOUSES},
counts AS ({_CATEGORY_COUNTS})
SELECT column_name, category,
       (SELECT count(*) FROM counts other
        WHERE other.column_name = own.column_name AND other.train_rows > 0
          AND (other.category < own.category OR own.train_rows = 0))::INT AS code,
       train_rows, score_rows
FROM counts own"""

HOUSE_FILL_ABSENT = f"""{_WITH_HOUSES}
SELECT id, {_impute_columns_sql([*NONE_FILL_COLUMNS, "functional", *ZERO_FILL_COLUMNS])} FROM train h"""

HOUSE_FILL_FRONTAGE = f"""{_WITH_HOUSES}
SELECT origin, id, {_impute_columns_sql(["lot_frontage"])},
       CASE WHEN h.lot_frontage IS NOT NULL THEN 'own'
            WHEN {_neighborhood_frontage_sql()} IS NOT NULL THEN 'neighborhood'
            ELSE 'overall' END AS filled_from
FROM houses h"""

HOUSE_FILL_STATISTICS = _WITH_HOUSES + _union_all(
    f"""SELECT '{name}' AS column_name, '{_get_fill_rule(name)[0]}' AS rule,
               {_get_fill_rule(name)[1] if name in _CATEGORICAL_FEATURES else "NULL"}::VARCHAR AS text_value,
               {_get_fill_rule(name)[1] if name in _NUMERIC_FEATURES else "NULL"}::DOUBLE AS number_value"""
    for name in _FEATURES
)

HOUSE_FILL_SCORING = (
    f"{_WITH_HOUSES} SELECT id, {_impute_columns_sql(_FEATURES)} FROM score h"
)

HOUSE_FILL_REMAINING = _WITH_HOUSES + _union_all(
    f"""SELECT id, '{name}' AS column_name,
               if(has_gap, {_median_sql(name)}, {_median_sql(name, "score")}) AS fill_value,
               if(has_gap, 'train', 'score') AS median_from
        FROM (SELECT id, EXISTS (SELECT 1 FROM train t WHERE t.{name} IS NULL) AS has_gap
              FROM score WHERE {name} IS NULL)"""
    for name in _NUMERIC_FEATURES
    if name not in (*ZERO_FILL_COLUMNS, "lot_frontage")
)

_OWN_MEDIAN_FILL_EXPRS = {
    name: f"""coalesce({name}, if(EXISTS (SELECT 1 FROM train t WHERE t.{name} IS NULL),
                                  {_median_sql(name)}, {_median_sql(name, "score")})) AS {name}"""
    for name in _NUMERIC_FEATURES
    if name not in (*ZERO_FILL_COLUMNS, "lot_frontage")
}

HOUSE_FILL_OWN_MEDIANS = f"""{_WITH_HOUSES}
SELECT id, {", ".join(_OWN_MEDIAN_FILL_EXPRS.get(name) or _impute_columns_sql([name]) for name in _FEATURES)}
FROM score h"""

_DEFAULT_FILL_VALUES = dict.fromkeys(_FEATURES, "'None'") | {
    name: _median_sql(name) for name in _NUMERIC_FEATURES
}

HOUSE_FILL_SIMPLE = f"""{_WITH_HOUSES}
SELECT origin, id, {", ".join(f"coalesce({c}, {value}) AS {c}" for c, value in _DEFAULT_FILL_VALUES.items())}
FROM houses"""

HOUSE_ERROR_REPORT = f"""{_WITH_HOUSES}
SELECT model, count(pred - sale_price) AS n_rows,
       count(pred - sale_price) FILTER (pred < 0 OR sale_price < 0) AS n_negative,
       sqrt(avg((pred - sale_price) ** 2)) AS rmse,
       sqrt(avg(CASE WHEN pred >= 0 AND sale_price >= 0
                     THEN (ln(1 + pred) - ln(1 + sale_price)) ** 2 END)) AS rmsle
FROM (SELECT DISTINCT id, model, if(isnan(pred), NULL, pred) AS pred FROM house_backtests)
LEFT JOIN train USING (id)
GROUP BY model"""
