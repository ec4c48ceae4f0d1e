"""DuckDB reference queries for the holiday jobs."""

from demandcast.plans.sql_fragments import DEDUPED_SALES

_IS_LOCAL_HOLIDAY = "EXISTS (SELECT 1 FROM holidays WHERE holidays.date = days.date AND locale_name = city)"
_IS_REGIONAL_HOLIDAY = "EXISTS (SELECT 1 FROM holidays WHERE holidays.date = days.date AND locale_name = state)"
_IS_NATIONAL_HOLIDAY = "EXISTS (SELECT 1 FROM holidays WHERE holidays.date = days.date AND locale = 'National')"


def _transactions_with_peak_sql(condition: str) -> str:
    return f"""(
        SELECT *, max(transactions) OVER (PARTITION BY store_nbr) AS peak
        FROM (SELECT DISTINCT date, store_nbr, coalesce(transactions, 0) AS transactions FROM store_transactions)
        JOIN stores USING (store_nbr) WHERE {condition}
    ) days"""


HOLIDAY_OVERLAY = f"""
SELECT date, store_nbr, transactions, if({_IS_LOCAL_HOLIDAY}, peak, 0) AS local_marker, if({_IS_REGIONAL_HOLIDAY}, peak, 0) AS region_marker,
    if({_IS_NATIONAL_HOLIDAY}, peak, 0) AS national_marker
FROM {_transactions_with_peak_sql("date >= '2016-02-01' AND date < '2016-09-01'")}
"""

CITY_HOLIDAY_MARKER = f"""
SELECT date, store_nbr, transactions, if({_IS_LOCAL_HOLIDAY}, peak, 0) AS marker
FROM {_transactions_with_peak_sql("true")} WHERE date > '2016-12-01' AND date < '2017-01-31'
"""

HOLIDAY_SALES_EFFECT = f"""
WITH days AS (
    SELECT date, store_nbr, city, state, sum(coalesce(unit_sales, 0)) AS total
    FROM {DEDUPED_SALES} JOIN stores USING (store_nbr) GROUP BY ALL
), means AS (
    SELECT store_nbr, kind, count(*) AS n_days, avg(total) AS mean_sales
    FROM (
        SELECT *, 'local' AS kind FROM days WHERE {_IS_LOCAL_HOLIDAY}
        UNION ALL SELECT *, 'region' FROM days WHERE {_IS_REGIONAL_HOLIDAY}
        UNION ALL SELECT *, 'national' FROM days WHERE {_IS_NATIONAL_HOLIDAY}
        UNION ALL SELECT *, 'ordinary' FROM days WHERE NOT ({_IS_LOCAL_HOLIDAY} OR {_IS_REGIONAL_HOLIDAY} OR {_IS_NATIONAL_HOLIDAY})
    ) GROUP BY ALL
)
SELECT means.*, means.mean_sales / nullif(ordinary.mean_sales, 0) AS lift
FROM means LEFT JOIN means ordinary ON ordinary.store_nbr = means.store_nbr AND ordinary.kind = 'ordinary'
"""
