"""DuckDB reference query for the forecast reissue job."""

from demandcast.plans.baselines_sql import FORECAST_PROMO_MEAN_LOG
from demandcast.plans.ingest_sql import UPSERT_SALES_FEED

REISSUE_FORECAST = f"""
WITH corrected_sales AS ({UPSERT_SALES_FEED})
SELECT *, abs(unit_sales - previous_sales) > 0.000001 AS revised FROM (
    SELECT id, coalesce(earlier.unit_sales, 0) AS previous_sales, coalesce(later.unit_sales, 0) AS unit_sales
    FROM forecast_template
    LEFT JOIN ({FORECAST_PROMO_MEAN_LOG}) earlier USING (id)
    LEFT JOIN ({FORECAST_PROMO_MEAN_LOG.replace("daily_sales", "corrected_sales")}) later USING (id)
)
"""
