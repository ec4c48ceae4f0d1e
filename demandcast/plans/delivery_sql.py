"""DuckDB reference queries for the stored forecast jobs."""

from demandcast.plans.sql_fragments import (
    WEIGHTED_RMSLE,
    DEDUPED_FORECASTS,
    SCORED_SALES,
)

VALIDATE_FORECASTS = """
SELECT run_name, count(DISTINCT id) AS n_ids, count(*) - count(DISTINCT id) AS repeated_rows,
    (
        SELECT count(*) FROM forecast_template
        WHERE id NOT IN (SELECT id FROM stored_forecasts own WHERE own.run_name = run.run_name)
    ) AS missing_ids,
    count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM forecast_template)) AS extra_ids,
    count(DISTINCT id) FILTER (unit_sales IS NULL) AS null_ids,
    count(DISTINCT id) FILTER (unit_sales < 0) AS negative_ids
FROM stored_forecasts run GROUP BY run_name
"""

COMPLETE_FORECAST = f"""
SELECT template.id, greatest(coalesce(run.unit_sales, 0), 0) AS unit_sales
FROM forecast_template template LEFT JOIN {DEDUPED_FORECASTS} run ON run.id = template.id AND run_name = 'gamma'
"""

SCORE_STORED_FORECASTS = f"""
SELECT run_name, count(*) AS n_rows, sum(weight) AS total_weight, {WEIGHTED_RMSLE} AS error FROM {SCORED_SALES} GROUP BY ALL
"""

FORECAST_AGREEMENT = f"""
WITH runs AS (SELECT * FROM {DEDUPED_FORECASTS} WHERE unit_sales IS NOT NULL)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_ids,
    CASE WHEN count(DISTINCT a.unit_sales) > 1 AND count(DISTINCT b.unit_sales) > 1
        THEN corr(a.unit_sales, b.unit_sales) END AS correlation,
    sum(a.unit_sales * b.unit_sales) AS dot_product
FROM runs a JOIN runs b ON a.id = b.id AND a.run_name < b.run_name GROUP BY ALL
"""

BLEND_FORECASTS = f"""
SELECT id, 0.4 * a.unit_sales + 0.6 * b.unit_sales AS unit_sales
FROM {DEDUPED_FORECASTS} a JOIN {DEDUPED_FORECASTS} b USING (id)
WHERE a.run_name = 'alpha' AND b.run_name = 'beta' AND a.unit_sales IS NOT NULL AND b.unit_sales IS NOT NULL
"""

RESTORE_FORECAST_UNITS = f"""
SELECT id, exp(CASE WHEN unit_sales < 0 THEN 0 ELSE unit_sales END) - 1 AS unit_sales
FROM {DEDUPED_FORECASTS} WHERE run_name = 'delta_log'
"""

EXPORT_FORECASTS = f"""
SELECT run_name, id, round(greatest(coalesce(unit_sales, 0), 0), 4) AS unit_sales,
    row_number() OVER (PARTITION BY run_name ORDER BY id) AS position
FROM {DEDUPED_FORECASTS}
"""
