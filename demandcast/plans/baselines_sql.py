"""DuckDB reference queries for the baseline jobs."""

from demandcast.plans.sql_fragments import (
    DIMENSION_JOINS,
    WEIGHTED_RMSLE,
    SHORT_FOLDS,
    grid,
)

# Baseline name -> (grouping keys, aggregate expression for the forecast in units).
_MODELS = {
    "mean_log": ("store_nbr, item_nbr", "exp(avg(log_sales)) - 1"),
    "promo_mean_log": ("store_nbr, item_nbr, onpromotion", "exp(avg(log_sales)) - 1"),
    "median": ("store_nbr, item_nbr", "median(units)"),
}


def _forecast_sql(model: str, grid_start: str) -> str:
    group_keys, agg_expr = _MODELS[model]
    return f"""
        SELECT id, coalesce(level, 0) AS unit_sales FROM horizon
        LEFT JOIN (
            SELECT {group_keys}, {agg_expr} AS level FROM {grid(grid_start)} WHERE date >= '2017-08-01' GROUP BY ALL
        ) USING ({group_keys})
    """


def _predictions_sql(model: str) -> str:
    group_keys, agg_expr = _MODELS[model]
    return f"""(
        WITH cells AS (
            SELECT * FROM {grid("2017-06-16")} JOIN {SHORT_FOLDS} ON date BETWEEN train_start AND validation_end
        )
        SELECT *, '{model}' AS model, ln(1 + coalesce(level, 0)) AS prediction, date - train_end AS lead_day
        FROM cells JOIN products USING (item_nbr)
        LEFT JOIN (
            SELECT fold, {group_keys}, {agg_expr} AS level FROM cells WHERE date <= train_end GROUP BY ALL
        ) USING (fold, {group_keys})
        WHERE date > train_end
    )"""


def _backtest_sql(model: str) -> str:
    return f"""
        SELECT fold, count(prediction) AS n_cells, {WEIGHTED_RMSLE} AS error, avg({WEIGHTED_RMSLE}) OVER () AS mean_error
        FROM {SHORT_FOLDS} LEFT JOIN {_predictions_sql(model)} USING (fold) GROUP BY fold
    """


FORECAST_PROMO_MEAN_LOG = _forecast_sql("promo_mean_log", "2017-06-16")

FORECAST_MEAN_LOG = _forecast_sql("mean_log", "2017-08-01")

FORECAST_MEDIAN = _forecast_sql("median", "2017-06-16")

FORECAST_KNOWN_PAIRS = f"""
SELECT id, coalesce(known.unit_sales, 0) AS unit_sales
FROM forecast_template LEFT JOIN (
    SELECT id, unit_sales FROM ({_forecast_sql("promo_mean_log", "2017-08-01")})
    JOIN horizon USING (id) {DIMENSION_JOINS} SEMI JOIN daily_sales USING (store_nbr, item_nbr)
) known USING (id)
"""

BACKTEST_PROMO_MEAN_LOG = _backtest_sql("promo_mean_log")

BACKTEST_MEDIAN = _backtest_sql("median")

BASELINE_LEADERBOARD = f"""
SELECT model, fold, {WEIGHTED_RMSLE} AS error,
    CAST(row_number() OVER (PARTITION BY fold ORDER BY round({WEIGHTED_RMSLE}, 9), model) AS INT) AS position
FROM ({" UNION ALL ".join(map(_predictions_sql, _MODELS))}) GROUP BY model, fold
"""

BACKTEST_ERROR_BY_SEGMENT = "UNION ALL".join(f"""
    SELECT fold, '{column}' AS dimension, CAST({column} AS VARCHAR) AS segment, count(*) AS n_cells, {WEIGHTED_RMSLE} AS error
    FROM {_predictions_sql("promo_mean_log")} WHERE {column} IS NOT NULL GROUP BY fold, {column}
    """ for column in ("family", "store_nbr", "lead_day"))

ROLLING_BACKTEST = f"""
WITH cells AS (
    SELECT *, 24 * year(date) + 2 * month(date) + CAST(day(date) > 15 AS INT) AS half_month
    FROM {grid("0001-01-01", "9999-12-31")} JOIN products USING (item_nbr)
)
SELECT make_date(year(date), month(date), if(day(date) > 15, 16, 1)) AS period_start, count(*) AS n_cells,
    {WEIGHTED_RMSLE} AS error
FROM cells JOIN (
    SELECT half_month + 1 AS half_month, store_nbr, item_nbr, avg(log_sales) AS prediction FROM cells GROUP BY ALL
) USING (half_month, store_nbr, item_nbr)
GROUP BY ALL
"""
