"""Shared pieces of the DuckDB statements that say, as plainly as possible, what each job returns.

The statements are for tests on small tables. They favour the obvious formulation, such as a full
grid and a self-join per lag, so that they share no technique with the jobs that they check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

DEDUPED_SALES = "(SELECT DISTINCT * FROM daily_sales)"
DEDUPED_FORECASTS = "(SELECT DISTINCT * FROM stored_forecasts)"
DAY_INDEX = "CAST(date - DATE '2013-01-01' AS INT) AS day_index"
CALENDAR_COLUMNS = "CAST(isodow(date) - 1 AS INT) AS weekday, isodow(date) >= 6 AS weekend, day(date) IN (1, 15, 16, 30, 31) AS salary"
ATTRIBUTE_COLUMNS = f"{CALENDAR_COLUMNS}, class, perishable = 1 AS perishable, family, city, type, cluster, state"
WEIGHTED_RMSLE = "sqrt(sum(weight * (prediction - log_sales) ** 2) / sum(weight))"
DIMENSION_JOINS = "JOIN products USING (item_nbr) JOIN stores USING (store_nbr)"

SEVEN_LAGS = range(12, 19)
MEAN_KEYS = (
    ["item_nbr"],
    ["store_nbr", "item_nbr"],
    ["store_nbr", "item_nbr", "onpromotion"],
)

SHORT_FOLDS = """(VALUES
    (1, DATE '2017-06-16', DATE '2017-06-30', DATE '2017-07-15'),
    (2, DATE '2017-07-01', DATE '2017-07-15', DATE '2017-07-31'),
    (3, DATE '2017-07-16', DATE '2017-07-31', DATE '2017-08-15')
) AS folds(fold, train_start, train_end, validation_end)"""

LONG_FOLDS = """(VALUES
    (1, DATE '2017-05-16', DATE '2017-06-30', DATE '2017-07-15'),
    (2, DATE '2017-06-01', DATE '2017-07-15', DATE '2017-07-31'),
    (3, DATE '2017-06-16', DATE '2017-07-31', DATE '2017-08-15')
) AS folds(fold, train_start, train_end, validation_end)"""

CLASSIFIED_LINES = r"""(
    SELECT *, CASE
        WHEN raw_line IS NULL OR raw_line = '' THEN 'blank'
        WHEN len(field) <> 6 THEN 'field_count'
        WHEN NOT regexp_full_match(field[1], '[0-9]{1,18}') THEN 'id'
        WHEN NOT regexp_full_match(field[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(field[2] AS DATE) IS NULL
            OR field[2] NOT BETWEEN '2013-01-01' AND '2017-08-15' THEN 'date'
        WHEN NOT regexp_full_match(field[3], '[0-9]{1,18}') THEN 'store_nbr'
        WHEN NOT regexp_full_match(field[4], '[0-9]{1,18}') THEN 'item_nbr'
        WHEN field[5] <> '' AND NOT regexp_full_match(field[5], '-?[0-9]{1,18}(\.[0-9]+)?') THEN 'unit_sales'
        WHEN field[6] NOT IN ('True', 'False', '') THEN 'onpromotion'
    END AS reason
    FROM (SELECT *, string_split(raw_line, ',') AS field FROM sales_feed)
    WHERE raw_line IS DISTINCT FROM 'id,date,store_nbr,item_nbr,unit_sales,onpromotion'
)"""

VALID_LINES = f"""(
    SELECT line_id, TRY_CAST(field[1] AS BIGINT) AS id, TRY_CAST(field[2] AS DATE) AS date,
        TRY_CAST(field[3] AS BIGINT) AS store_nbr, TRY_CAST(field[4] AS BIGINT) AS item_nbr,
        TRY_CAST(field[5] AS DOUBLE) AS unit_sales, field[6] = 'True' AS onpromotion, received_at
    FROM {CLASSIFIED_LINES} WHERE reason IS NULL
)"""

LATEST_LINES = f"""(
    SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion, line_id FROM {VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY date, store_nbr, item_nbr ORDER BY received_at DESC, line_id DESC) = 1
)"""

SCORED_SALES = f"""(
    SELECT run_name, date, weight,
        ln(1 + greatest(sale.unit_sales, 0)) AS log_sales, ln(1 + greatest(run.unit_sales, 0)) AS prediction
    FROM {DEDUPED_SALES} sale JOIN {DEDUPED_FORECASTS} run USING (id) JOIN products USING (item_nbr)
    WHERE sale.unit_sales IS NOT NULL AND run.unit_sales IS NOT NULL
)"""


def grid(first: str = "2017-04-04", last: str = "2017-08-15") -> str:
    """Every combination of the dates, stores and items seen in a range, with its sales."""
    return f"""(
        WITH seen AS (SELECT * FROM {DEDUPED_SALES} WHERE date BETWEEN '{first}' AND '{last}')
        SELECT id, date, store_nbr, item_nbr, coalesce(unit_sales, 0) AS unit_sales,
            coalesce(onpromotion, false) AS onpromotion,
            greatest(coalesce(unit_sales, 0), 0) AS units, ln(1 + units) AS log_sales
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT date) FROM seen)) AS date
            FROM (
                SELECT item_nbr, unnest((SELECT list(DISTINCT store_nbr) FROM seen)) AS store_nbr
                FROM (SELECT DISTINCT item_nbr FROM seen)
            )
        ) LEFT JOIN seen USING (date, store_nbr, item_nbr)
    )"""


def lags(days: Iterable[int], visible: str = "true", default: str = "NULL") -> str:
    """For the row ``cell``, its pair's log sales in ``history`` so many days earlier."""
    return ", ".join(f"""coalesce((
            SELECT log_sales FROM history past
            WHERE past.store_nbr = cell.store_nbr AND past.item_nbr = cell.item_nbr
                AND past.date = cell.date - {lag} AND {visible}
        ), {default}) AS unit_sales_lag_{lag}""" for lag in days)


def means(
    key_sets: Iterable[Sequence[str]],
    visible: str,
    prefix: str = "",
    default: str = "NULL",
) -> str:
    """For the row ``cell``, the mean log sales of the visible rows of ``history`` with the same keys."""
    return ", ".join(
        f"""coalesce((
            SELECT avg(log_sales) FROM history past
            WHERE {" AND ".join(f"past.{key} = cell.{key}" for key in keys)} AND {visible}
        ), {default}) AS {prefix}mean_unit_sales_by_{"_".join(keys)}"""
        for keys in key_sets
    )


def block_index_sql(row: str, days: int) -> str:
    """The number of a row's block of ``days`` days, counted back from the last day of sales."""
    return f"CAST((DATE '2017-08-15' - {row}.date) // {days} AS INT)"


def in_lagged_block_sql(days: int) -> str:
    """Whether ``past`` lies in the block of ``cell``, one of the last 112 days, moved 14 days back."""
    return f"{block_index_sql('past', days)} = {block_index_sql('cell', days)} + {14 // days} AND cell.date >= '2017-04-26'"
