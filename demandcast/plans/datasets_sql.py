"""DuckDB reference queries for the dataset jobs."""

from demandcast.plans.sql_fragments import (
    ATTRIBUTE_COLUMNS,
    CALENDAR_COLUMNS,
    DIMENSION_JOINS,
    DAY_INDEX,
    LONG_FOLDS,
    DEDUPED_SALES,
    grid,
)

DENSIFY_GRID = f"SELECT * EXCLUDE (units, log_sales) FROM {grid()}"

DENSIFY_HORIZON_PAIRS = f"""
SELECT id, date, store_nbr, item_nbr, coalesce(unit_sales, 0) AS unit_sales, coalesce(onpromotion, false) AS onpromotion
FROM (
    SELECT *, unnest((SELECT list(DISTINCT date) FROM daily_sales)) AS date
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM horizon)
) LEFT JOIN {DEDUPED_SALES} USING (date, store_nbr, item_nbr)
"""

ENRICH_SALES = f"""
SELECT id, date, store_nbr, item_nbr, unit_sales, coalesce(onpromotion, false) AS onpromotion, {ATTRIBUTE_COLUMNS}
FROM {DEDUPED_SALES} {DIMENSION_JOINS}
"""

NORMALIZE_TYPES = f"""
SELECT CAST(date - DATE '2013-01-01' AS SMALLINT) AS day_index, store_nbr, item_nbr, unit_sales, onpromotion,
    CAST(weekday AS SMALLINT) AS weekday, weekend, salary, CAST(class AS SMALLINT) AS class, perishable,
    CAST(cluster AS SMALLINT) AS cluster
FROM ({ENRICH_SALES})
"""

WEIGHTED_LOG_TARGET = f"""
SELECT date, store_nbr, item_nbr, ln(1 + CASE WHEN unit_sales < 0 THEN 0 ELSE unit_sales END) AS log_sales, weight
FROM {DEDUPED_SALES} JOIN products USING (item_nbr)
"""

CALENDAR_FEATURES = f"""
SELECT date, {DAY_INDEX}, {CALENDAR_COLUMNS}, {", ".join(f"isodow(date) = {n + 1} AS weekday_{n}" for n in range(7))}
FROM (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT date FROM daily_sales UNION SELECT date FROM horizon)
)
"""

HISTORY_HORIZON_UNION = """
SELECT 'history' AS source, * FROM daily_sales UNION ALL BY NAME SELECT 'horizon' AS source, * FROM horizon
"""

ASSIGN_FOLDS = f"""
SELECT fold, CASE WHEN date <= train_end THEN 'train' ELSE 'validation' END AS role, sale.*
FROM {DEDUPED_SALES} sale JOIN {LONG_FOLDS} ON date BETWEEN train_start AND validation_end
"""

EXTRACT_VALIDATION_FOLDS = f"""
SELECT *, CASE WHEN date <= '2017-07-15' THEN 1 WHEN date <= '2017-07-31' THEN 2 ELSE 3 END AS fold
FROM {DEDUPED_SALES} WHERE date BETWEEN '2017-07-01' AND '2017-08-15'
"""

SPLIT_KNOWN_UNKNOWN = """
SELECT *, EXISTS (
    SELECT 1 FROM daily_sales sale WHERE sale.store_nbr = horizon.store_nbr AND sale.item_nbr = horizon.item_nbr
) AS known
FROM horizon
"""

SPLIT_ORDERED_FRACTION = """
SELECT id, row_number() OVER (ORDER BY id) AS position,
    CASE WHEN position <= 7 * count(*) OVER () // 10 THEN 'train' ELSE 'validation' END AS role
FROM horizon SEMI JOIN daily_sales USING (store_nbr, item_nbr)
"""
