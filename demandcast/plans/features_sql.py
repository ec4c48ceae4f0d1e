"""DuckDB reference queries for the feature jobs."""

from demandcast.plans.catalogue_sql import LABEL_ENCODE_PRODUCTS, LABEL_ENCODE_STORES
from demandcast.plans.sql_fragments import (
    ATTRIBUTE_COLUMNS,
    CALENDAR_COLUMNS,
    DIMENSION_JOINS,
    MEAN_KEYS,
    SEVEN_LAGS,
    SHORT_FOLDS,
    block_index_sql,
    grid,
    lags,
    means,
    in_lagged_block_sql,
)

_FULL_GRID_CTE = f"WITH history AS MATERIALIZED {grid()}"
_ENRICHED_GRID_CTE = (
    f"WITH history AS MATERIALIZED (SELECT * FROM {grid()} {DIMENSION_JOINS})"
)
_CELL_KEY = "date, store_nbr, item_nbr"
_LAST_22_DAYS = "past.date >= '2017-07-25'"
_BLOCK_START = f"DATE '2017-08-02' - 14 * {block_index_sql('cell', 14)}"
_BEFORE_BLOCK = f"past.date BETWEEN {_BLOCK_START} - 22 AND {_BLOCK_START} - 1"
_ATTRIBUTE_PERIODS = (
    (1, "train", "2017-05-01", "2017-06-15"),
    (1, "validation", "2017-06-16", "2017-06-30"),
    (2, "train", "2017-05-16", "2017-06-30"),
    (2, "validation", "2017-07-01", "2017-07-15"),
    (3, "train", "2017-06-01", "2017-07-15"),
    (3, "validation", "2017-07-16", "2017-07-31"),
    (4, "train", "2017-06-16", "2017-07-31"),
    (4, "validation", "2017-08-01", "2017-08-15"),
)
_COARSE_KEYS = (
    "class",
    "perishable",
    "family",
    "city",
    "type",
    "cluster",
    "state",
    "store_nbr",
    "onpromotion",
)


def _block_means_sql(block_days: int, prefix: str) -> str:
    return f"""{_FULL_GRID_CTE}
        SELECT {_CELL_KEY}, log_sales, onpromotion, if(date >= '2017-04-26', {block_index_sql("cell", block_days)}, NULL) AS block,
            {means(MEAN_KEYS, in_lagged_block_sql(block_days), prefix)}
        FROM history cell
    """


ADD_LAGS = f"{_FULL_GRID_CTE} SELECT {_CELL_KEY}, log_sales, {lags(SEVEN_LAGS)} FROM history cell"

TWO_WEEK_BLOCK_MEANS = _block_means_sql(14, "")

ONE_WEEK_BLOCK_MEANS = _block_means_sql(7, "week1_")

ATTRIBUTE_BLOCK_MEANS = f"""{_ENRICHED_GRID_CTE}
SELECT {_CELL_KEY}, log_sales, {means([[column] for column in _COARSE_KEYS], in_lagged_block_sql(14))}
FROM history cell WHERE date >= '2017-04-26'
"""

BLOCK_HISTORY_FEATURES = f"""{_FULL_GRID_CTE}
SELECT * RENAME (mean_unit_sales_by_store_nbr_item_nbr_onpromotion AS unit_sales_mean)
FROM (
    SELECT {_CELL_KEY}, {block_index_sql("cell", 14)} AS block, log_sales, onpromotion,
        {means(MEAN_KEYS[2:], _BEFORE_BLOCK, default="0")}, {lags(SEVEN_LAGS, _BEFORE_BLOCK, default="0")}
    FROM history cell WHERE block < 8
)
"""

FOLD_VALIDATION_FEATURES = f"""{_FULL_GRID_CTE}
SELECT fold, {_CELL_KEY}, {lags(SEVEN_LAGS, "past.date <= train_end")},
    {means(MEAN_KEYS, f"{in_lagged_block_sql(14)} AND past.date <= train_end")}
FROM history cell JOIN {SHORT_FOLDS} ON date > train_end AND date <= validation_end
"""

MEAN_ENCODE = f"""{_FULL_GRID_CTE}
SELECT id, {means([["onpromotion"], ["store_nbr"], *MEAN_KEYS], _LAST_22_DAYS)} FROM horizon cell
"""

HORIZON_FEATURES = f"""{_ENRICHED_GRID_CTE}
SELECT id, onpromotion, {ATTRIBUTE_COLUMNS}, {lags(SEVEN_LAGS, _LAST_22_DAYS)},
    {means(MEAN_KEYS, _LAST_22_DAYS)}, {means(MEAN_KEYS, "past.date >= '2017-08-09'", "week1_")}
FROM horizon cell {DIMENSION_JOINS}
"""

ATTRIBUTE_MEAN_TABLE = _ENRICHED_GRID_CTE + "UNION ALL".join(f"""
    SELECT '{column}' AS attribute, CAST({column} AS VARCHAR) AS value, count(*) AS n_cells,
        avg(log_sales) AS mean_log_sales
    FROM history WHERE {column} IS NOT NULL GROUP BY {column}
    """ for column in (*_COARSE_KEYS, "item_nbr"))

FEATURES_ATTRIBUTE_MODEL = "UNION ALL".join(f"""
    SELECT {fold} AS fold, '{role}' AS role, {_CELL_KEY}, log_sales, weight, onpromotion, {ATTRIBUTE_COLUMNS}
    FROM {grid(start_date, end_date)} {DIMENSION_JOINS}
    """ for fold, role, start_date, end_date in _ATTRIBUTE_PERIODS)

FEATURES_LAG_MODEL = f"""{_ENRICHED_GRID_CTE}
SELECT {_CELL_KEY}, log_sales, weight, onpromotion, {CALENDAR_COLUMNS}, class, cluster, state,
    {lags(SEVEN_LAGS)}, {means(MEAN_KEYS[2:], in_lagged_block_sql(14))}
FROM history cell WHERE date >= '2017-05-16'
"""

FEATURES_ENCODED_MODEL = f"""{_ENRICHED_GRID_CTE}
SELECT {_CELL_KEY}, log_sales, weight, onpromotion, {ATTRIBUTE_COLUMNS}, {lags([12, 13, 14], default="0")},
    {means(MEAN_KEYS, in_lagged_block_sql(14), default="0")}, {means(MEAN_KEYS, in_lagged_block_sql(7), "week1_", "0")}
FROM history cell WHERE date >= '2017-05-16'
"""

FEATURES_ORDINAL_MODEL = f"""
WITH history AS MATERIALIZED (
    SELECT *, {CALENDAR_COLUMNS} FROM {grid()}
    JOIN ({LABEL_ENCODE_PRODUCTS}) USING (item_nbr) JOIN ({LABEL_ENCODE_STORES}) USING (store_nbr)
)
SELECT {_CELL_KEY}, log_sales, weight, CAST(onpromotion AS INT) AS onpromotion, weekday, CAST(weekend AS INT) AS weekend,
    CAST(salary AS INT) AS salary, coalesce(class, 0) AS class, perishable, coalesce(family_code, 0) AS family_code,
    coalesce(city_code, 0) AS city_code, coalesce(type_code, 0) AS type_code, coalesce(cluster, 0) AS cluster,
    coalesce(state_code, 0) AS state_code,
    {lags(SEVEN_LAGS, default="0")}, {means(MEAN_KEYS, in_lagged_block_sql(14), default="0")}
FROM history cell WHERE date >= '2017-05-16'
"""
