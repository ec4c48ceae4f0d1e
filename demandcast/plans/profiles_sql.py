"""DuckDB reference queries for the exact profiling jobs."""

from demandcast.plans.profiles import COUNTED_COLUMNS, PROFILED_TABLES
from demandcast.plans.sql_fragments import DEDUPED_SALES
from demandcast.sources.schemas import TABLE_SCHEMAS


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    date_expr = column if data_type == "date" else "CAST(NULL AS DATE)"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
            count(*) FILTER ({column} IS NULL) AS n_null, count(DISTINCT {column}) AS n_distinct,
            min({date_expr}) AS min_date, max({date_expr}) AS max_date
        FROM {table}
    """


def _counts(table: str, column: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, value, n_rows,
            CAST(row_number() OVER (ORDER BY n_rows DESC, value) AS INT) AS position
        FROM (SELECT CAST({column} AS VARCHAR) AS value, count(*) AS n_rows FROM {table} GROUP BY ALL)
        WHERE value IS NOT NULL
    """


def _head_or_tail_sql(side: str, direction: str, limit: int) -> str:
    order_by = f"date {direction}, item_nbr {direction}, store_nbr {direction}"
    return f"""
        SELECT '{side}' AS side, CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS position, *
        FROM {DEDUPED_SALES} QUALIFY position <= {limit}
    """


PROFILE_TABLES = "UNION ALL".join(
    _column_profile_sql(table, *column.split())
    for table in PROFILED_TABLES
    for column in TABLE_SCHEMAS[table].split(",")
)

VALUE_COUNTS = "UNION ALL".join(
    _counts(table, column)
    for table, columns in COUNTED_COLUMNS.items()
    for column in columns
)

FIRST_LAST_ROWS = f"{_head_or_tail_sql('first', 'ASC', 25)} UNION ALL {_head_or_tail_sql('last', 'DESC', 5)}"

DAILY_COVERAGE = f"""
SELECT *, n_cells / nullif(possible_cells, 0) AS coverage
FROM (
    SELECT date, count(*) AS n_cells, (SELECT count(*) FROM products) * (SELECT count(*) FROM stores) AS possible_cells
    FROM {DEDUPED_SALES} GROUP BY date
)
"""

VALIDATE_INPUTS = f"""
SELECT 'sales_repeated' AS check_name, (SELECT count(*) FROM daily_sales) - count(*) AS n_found FROM {DEDUPED_SALES}
UNION ALL SELECT 'sales_null_units', count(*) FROM {DEDUPED_SALES} WHERE unit_sales IS NULL
UNION ALL SELECT 'sales_negative_units', count(*) FROM {DEDUPED_SALES} WHERE unit_sales < 0
UNION ALL SELECT 'sales_null_promotion', count(*) FROM {DEDUPED_SALES} WHERE onpromotion IS NULL
UNION ALL SELECT 'sales_unknown_item', count(*) FROM {DEDUPED_SALES} ANTI JOIN products USING (item_nbr)
UNION ALL SELECT 'sales_unknown_store', count(*) FROM {DEDUPED_SALES} ANTI JOIN stores USING (store_nbr)
UNION ALL SELECT 'sales_missing_days', coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0) FROM daily_sales
UNION ALL SELECT 'horizon_unknown_item', count(*) FROM horizon ANTI JOIN products USING (item_nbr)
UNION ALL SELECT 'horizon_unknown_store', count(*) FROM horizon ANTI JOIN stores USING (store_nbr)
"""

PAIR_MEAN_MEDIAN = f"""
SELECT item_nbr, store_nbr, count(unit_sales) AS n_days, avg(unit_sales) AS mean_sales,
    median(unit_sales) AS median_sales
FROM {DEDUPED_SALES} GROUP BY ALL
"""

NEW_PAIRS = "SELECT item_nbr, store_nbr FROM horizon EXCEPT SELECT item_nbr, store_nbr FROM daily_sales"

RETIRED_PAIRS = "SELECT item_nbr, store_nbr FROM daily_sales EXCEPT SELECT item_nbr, store_nbr FROM horizon"

PAIR_COVERAGE_REPORT = f"""
SELECT *, unseen_rows / nullif(horizon_rows, 0) AS unseen_share
FROM (
    SELECT (SELECT count(DISTINCT (item_nbr, store_nbr)) FROM daily_sales) AS history_pairs,
        (SELECT count(DISTINCT (item_nbr, store_nbr)) FROM horizon) AS horizon_pairs,
        (SELECT count(*) FROM ({NEW_PAIRS})) AS new_pairs,
        (SELECT count(*) FROM ({RETIRED_PAIRS})) AS retired_pairs,
        (SELECT count(*) FROM horizon) AS horizon_rows,
        (SELECT count(*) FROM horizon ANTI JOIN daily_sales USING (item_nbr, store_nbr)) AS unseen_rows
)
"""

ZERO_SALES_RUNS = """
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM daily_sales)),
sold AS (
    SELECT *, day - lag(day) OVER (PARTITION BY item_nbr, store_nbr ORDER BY day) - 1 AS gap
    FROM (SELECT DISTINCT item_nbr, store_nbr, date FROM daily_sales WHERE unit_sales > 0) JOIN days USING (date)
),
runs AS (
    SELECT item_nbr, store_nbr, min(date) AS first_sale, max(date) AS last_sale, count(day) AS selling_days,
        coalesce(min(day) - 1, 0) AS leading_zeros, coalesce(sum(gap), 0)::BIGINT AS inner_zeros,
        (SELECT count(*) FROM days) - coalesce(max(day), 0) AS trailing_zeros, coalesce(max(gap), 0) AS longest_gap
    FROM (SELECT DISTINCT item_nbr, store_nbr FROM daily_sales) LEFT JOIN sold USING (item_nbr, store_nbr)
    GROUP BY item_nbr, store_nbr
)
SELECT *, min(trailing_zeros) OVER (PARTITION BY item_nbr) AS item_trailing_zeros FROM runs
"""
