"""DuckDB SQL reference implementations of the flat queries, used to verify results in tests."""

from __future__ import annotations

_KEYWORD_FLAGS = [f"kw{number}" for number in range(1, 14)]
_MEASUREMENTS = (
    "build_tech floor_no area rooms balcon metro_dist g_lift n_photos".split()
)


def _listings_sql(table: str, double_cols: list[str]) -> str:
    nan_to_null = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_cols
    )
    return f"""
    SELECT *, year * 12 + month AS year_month_idx
    FROM (SELECT * REPLACE ({nan_to_null}),
                 split_part(list_date, '-', 1)::INT AS year,
                 split_part(list_date, '-', 2)::INT AS month
          FROM {table})"""


_PRICE_AGGREGATES = """
    avg(price) AS price_mean,
    median(price) AS price_median,
    avg(price / nullif(area, 0)) AS price_per_sqm,
    count(price) AS n_prices"""

_STREET_FEATURES = """
    coalesce(own.price_mean, overall.price_mean) AS street_price_mean,
    coalesce(own.price_median, overall.price_median) AS street_price_median,
    coalesce(own.price_per_sqm, overall.price_per_sqm) AS street_price_per_sqm,
    coalesce(own.n_prices, 0) AS street_count,
    coalesce(own.price_per_sqm, overall.price_per_sqm) * area AS street_price_by_area"""

_DATE_FEATURES = """
    year, month, year_month_idx,
    year_month_idx - (SELECT min(year_month_idx) FROM train) AS months_from_start"""

_ROW_FEATURES = f"""
    area * rooms AS area_x_rooms,
    floor_no / nullif(area, 0) AS floor_per_area,
    rooms / nullif(area, 0) AS rooms_per_area,
    area / nullif(rooms, 0) AS area_per_room,
    coalesce(list_sum([{", ".join(_KEYWORD_FLAGS)}]), 0)::INT AS kw_sum,
    (build_tech IS NULL)::INT AS build_tech_missing,
    (metro_dist IS NULL)::INT AS metro_dist_missing,
    (g_lift IS NULL)::INT AS g_lift_missing"""

_ALL_FEATURES = f"""
    street_id, {_DATE_FEATURES}, {", ".join(_MEASUREMENTS)}, {_ROW_FEATURES},
    street_price_mean, street_price_median, street_price_per_sqm, street_count,
    street_price_by_area, market_price_past, {", ".join(_KEYWORD_FLAGS)}"""

WITH_LISTINGS = f"""
WITH train AS ({_listings_sql("flats_train", [*_MEASUREMENTS, "price"])}),
score AS ({_listings_sql("flats_score", _MEASUREMENTS)}),
months AS (
    SELECT year_month_idx, count(*) AS listings, avg(price) AS mean_price,
           (row_number() OVER (ORDER BY year_month_idx) - 1)::INT AS month_rank,
           count(*) OVER () AS n_months
    FROM train GROUP BY year_month_idx),
month_folds AS (
    SELECT *, CASE WHEN month_rank < warm THEN 0
                   ELSE least(5, 1 + (month_rank - warm) // greatest(1, (n_months - warm) // 5))
              END::INT AS fold
    FROM (SELECT *, greatest(1, n_months // 6) AS warm FROM months)),
folded AS (SELECT train.*, fold FROM train JOIN month_folds USING (year_month_idx)),
folds AS (SELECT DISTINCT fold FROM month_folds),
sources AS (
    SELECT folds.fold, street_id, price, area
    FROM folds JOIN folded ON folded.fold < folds.fold OR (folds.fold = 0 AND folded.fold = 0)),
past_streets AS (SELECT fold, street_id, {_PRICE_AGGREGATES} FROM sources GROUP BY ALL),
past_market AS (SELECT fold, {_PRICE_AGGREGATES} FROM sources GROUP BY ALL),
streets AS (SELECT street_id, {_PRICE_AGGREGATES} FROM train WHERE street_id IS NOT NULL GROUP BY ALL),
train_streets AS (
    SELECT id, fold, {_STREET_FEATURES}
    FROM folded
    LEFT JOIN past_streets own USING (fold, street_id)
    LEFT JOIN past_market overall USING (fold)),
score_streets AS (
    SELECT id, {_STREET_FEATURES}
    FROM score
    LEFT JOIN streets own USING (street_id)
    JOIN (SELECT {_PRICE_AGGREGATES} FROM train) overall ON true),
train_levels AS (
    SELECT id, year_month_idx, fold,
           (SELECT avg(mean_price) FROM month_folds m
            WHERE m.fold < f.fold OR (f.fold = 0 AND m.year_month_idx < f.year_month_idx)
           ) AS market_price_past
    FROM folded f),
score_levels AS (
    SELECT id, s.year_month_idx, count(mean_price)::INT AS months_used,
           coalesce(avg(mean_price), (SELECT avg(price) FROM train)) AS market_price_past
    FROM score s LEFT JOIN months m ON m.year_month_idx < s.year_month_idx
    GROUP BY id, s.year_month_idx)
"""

FLAT_BASE_FEATURES = f"""{WITH_LISTINGS}
SELECT 'train' AS origin, id, {_DATE_FEATURES}, {_ROW_FEATURES} FROM train
UNION ALL
SELECT 'score', id, {_DATE_FEATURES}, {_ROW_FEATURES} FROM score"""

FLAT_TIME_FOLDS = f"""{WITH_LISTINGS}
SELECT year_month_idx, month_rank, fold, listings, mean_price FROM month_folds"""

FLAT_FOLD_MEMBERSHIP = f"""{WITH_LISTINGS}
SELECT folds.fold, id, if(folded.fold = folds.fold, 'valid', 'train') AS split
FROM folds JOIN folded ON folded.fold <= folds.fold
WHERE folds.fold > 0"""

FLAT_MARKET_LEVEL_PAST = f"{WITH_LISTINGS} SELECT * FROM train_levels"

FLAT_MARKET_LEVEL_ASOF = f"{WITH_LISTINGS} SELECT * FROM score_levels"

FLAT_STREET_STATS = f"""{WITH_LISTINGS}
SELECT street_id, price_mean AS street_price_mean, price_median AS street_price_median,
       price_per_sqm AS street_price_per_sqm, n_prices AS street_count
FROM streets"""

FLAT_FOLD_FALLBACKS = f"""{WITH_LISTINGS}
SELECT fold, n_prices, price_mean, price_median, price_per_sqm, listings, unseen_listings
FROM past_market
JOIN (SELECT fold, count(*) AS listings, count(*) FILTER (street_count = 0) AS unseen_listings
      FROM train_streets GROUP BY fold) USING (fold)"""

FLAT_STREET_ENCODING_OOF = f"{WITH_LISTINGS} SELECT * FROM train_streets"

FLAT_STREET_ENCODING_SCORING = f"{WITH_LISTINGS} SELECT * FROM score_streets"

FLAT_STREET_CODES = f"""{WITH_LISTINGS}
SELECT origin, id, street_id, coalesce(code, (SELECT count(*) FROM streets)) AS street_code
FROM (SELECT 'train' AS origin, id, street_id FROM train
      UNION ALL SELECT 'score', id, street_id FROM score)
LEFT JOIN (SELECT street_id, row_number() OVER (ORDER BY street_id) - 1 AS code FROM streets)
USING (street_id)"""

FLAT_TRAINING_FEATURES = f"""{WITH_LISTINGS}
SELECT id, fold, price, {_ALL_FEATURES}
FROM train JOIN train_streets USING (id) JOIN train_levels USING (id, year_month_idx, fold)"""

FLAT_SCORING_FEATURES = f"""{WITH_LISTINGS}
SELECT id, {_ALL_FEATURES}
FROM score JOIN score_streets USING (id) JOIN score_levels USING (id, year_month_idx)"""

FLAT_BASELINE_BACKTEST = f"""{WITH_LISTINGS}
SELECT fold, baseline, count(price - pred) AS n_rows, avg(abs(price - pred)) AS mae
FROM (SELECT fold, price,
             unnest(['median', 'street_mean', 'street_area']) AS baseline,
             unnest([price_median, street_price_mean, street_price_by_area]) AS pred
      FROM train JOIN train_streets USING (id) JOIN past_market USING (fold)
      WHERE fold > 0)
GROUP BY ALL"""

_WITH_ALIGNED = f"""{WITH_LISTINGS},
predicted AS (SELECT DISTINCT * FROM flat_backtests WHERE NOT isnan(pred)),
aligned AS (
    SELECT f.id, year_month_idx, fold, price, a.pred AS pred_a, b.pred AS pred_b, c.pred AS pred_c,
           0.5 * a.pred + 0.3 * b.pred + 0.2 * c.pred AS blend
    FROM folded f
    JOIN predicted a ON a.id = f.id AND a.model = 'a'
    JOIN predicted b ON b.id = f.id AND b.model = 'b'
    JOIN predicted c ON c.id = f.id AND c.model = 'c'
    WHERE fold > 0 AND price IS NOT NULL)
"""

_MODELS = "unnest(['a', 'b', 'c', 'blend']) AS model"
_ERRORS = """count(*) AS n_rows,
    unnest([avg(abs(price - pred_a)), avg(abs(price - pred_b)),
            avg(abs(price - pred_c)), avg(abs(price - blend))]) AS mae"""
_IS_RECENT = "year_month_idx >= 2012 * 12 + 2"

FLAT_PREDICTIONS_ALIGNED = f"{_WITH_ALIGNED} SELECT * FROM aligned"

FLAT_MAE_REPORT = f"""{_WITH_ALIGNED}
SELECT {_MODELS}, fold::VARCHAR AS scope, {_ERRORS} FROM aligned GROUP BY fold
UNION ALL
SELECT {_MODELS}, 'all', {_ERRORS} FROM aligned"""

FLAT_RECENT_MAE = (
    f"{_WITH_ALIGNED} SELECT {_MODELS}, {_ERRORS} FROM aligned WHERE {_IS_RECENT}"
)

BLEND_METRICS_CHECKPOINT = f"""{_WITH_ALIGNED}
SELECT 0.5::DOUBLE AS weight_a, 0.3::DOUBLE AS weight_b, 0.2::DOUBLE AS weight_c,
       avg(abs(price - blend)) AS cv_mae,
       avg(abs(price - blend)) FILTER ({_IS_RECENT}) AS temp_mae
FROM aligned"""

WITH_LATEST_SAVES = """
WITH latest AS (
    SELECT id, model, fold, if(isnan(pred), NULL, pred) AS pred, saved_at
    FROM flat_checkpoints
    QUALIFY row_number() OVER (PARTITION BY id, model, fold ORDER BY saved_at DESC) = 1)
"""

FLAT_FOLD_AVERAGE = f"""{WITH_LATEST_SAVES}
SELECT id, model, count(pred)::INT AS n_folds, avg(pred) AS pred FROM latest GROUP BY ALL"""

CHECKPOINT_GAPS = f"""{WITH_LATEST_SAVES},
expected AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS fold
    FROM (SELECT id, unnest(['a', 'b', 'c']) AS model FROM (SELECT DISTINCT id FROM latest)))
SELECT id, model, count(*)::INT AS n_missing, string_agg(fold, ',' ORDER BY fold) AS missing_folds
FROM expected LEFT JOIN latest USING (id, model, fold)
WHERE pred IS NULL
GROUP BY ALL"""

FLAT_FORECAST_FROM_CHECKPOINTS = f"""{WITH_LATEST_SAVES}
SELECT id, blend, least(greatest(blend, 500000), 50000000) AS price
FROM (SELECT id,
             sum(pred * CASE model WHEN 'a' THEN 0.5 WHEN 'b' THEN 0.3 ELSE 0.2 END) / 5 AS blend
      FROM latest
      WHERE model IN ('a', 'b', 'c') AND fold BETWEEN 1 AND 5
      GROUP BY id HAVING count(pred) = 15)"""
