"""Brute-force DuckDB reference query for the exact nearest-neighbour search."""

from demandcast.plans.sql_fragments import (
    DIMENSION_JOINS,
    WEIGHTED_RMSLE,
    SEVEN_LAGS,
    SHORT_FOLDS,
    grid,
    lags,
)

_LAGS = [f"unit_sales_lag_{lag}" for lag in SEVEN_LAGS]
_VECTOR = ", ".join(["fold", *_LAGS])
_DISTANCE = " + ".join(
    f"abs(a.{lag} - b.{lag}) / greatest(a.{lag} + b.{lag}, 1e-300)" for lag in _LAGS
)

BACKTEST_NEIGHBOURS = f"""
WITH history AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY date, store_nbr, item_nbr) AS tie_order FROM {grid()} {DIMENSION_JOINS}
), cells AS MATERIALIZED (
    SELECT fold, date <= train_end AS trains, tie_order, log_sales, weight,
        {lags(SEVEN_LAGS, "past.date <= train_end", default="0")}
    FROM history cell JOIN {SHORT_FOLDS} ON date BETWEEN train_start AND validation_end
), predictions AS (
    SELECT a.*, list_avg(min_by(b.log_sales, CAST(1e9 * ({_DISTANCE}) AS BIGINT) * 1000000000 + b.tie_order, 10))
        AS prediction
    FROM (SELECT DISTINCT {_VECTOR} FROM cells WHERE NOT trains) a
    JOIN (
        SELECT * FROM cells WHERE trains QUALIFY row_number() OVER (PARTITION BY {_VECTOR} ORDER BY tie_order) <= 10
    ) b ON a.fold = b.fold
    GROUP BY ALL
)
SELECT fold, count(log_sales) AS n_cells, {WEIGHTED_RMSLE} AS error
FROM {SHORT_FOLDS}
LEFT JOIN (SELECT * FROM cells WHERE NOT trains) USING (fold) LEFT JOIN predictions USING ({_VECTOR})
GROUP BY fold
"""
