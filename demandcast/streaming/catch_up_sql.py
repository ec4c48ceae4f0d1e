"""DuckDB reference queries for the output of the streaming jobs once all input is processed."""

from demandcast.plans.baselines_sql import FORECAST_MEAN_LOG
from demandcast.plans.families_sql import FAMILY_DAILY_SALES
from demandcast.plans.sql_fragments import WEIGHTED_RMSLE, LATEST_LINES, SCORED_SALES

STREAM_INGEST_FEED = f"SELECT * FROM {LATEST_LINES}"

STREAM_DISTINCT_PAIRS = """
SELECT *, (item_nbr, store_nbr) IN (SELECT (item_nbr, store_nbr) FROM horizon) AS in_horizon
FROM (SELECT DISTINCT item_nbr, store_nbr FROM daily_sales)
"""

STREAM_FAMILY_DAILY_SALES = FAMILY_DAILY_SALES

STREAM_FORECAST_MEAN_LOG = FORECAST_MEAN_LOG

STREAM_FORECAST_ERROR = f"SELECT run_name, date, count(*) AS n_rows, {WEIGHTED_RMSLE} AS error FROM {SCORED_SALES} GROUP BY ALL"
