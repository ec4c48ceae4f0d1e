"""DuckDB reference queries for the item family jobs."""

from demandcast.plans.sql_fragments import DEDUPED_SALES

FAMILY_DAILY_SALES = f"""
SELECT date, family, coalesce(sum(unit_sales), 0) AS unit_sales
FROM (
    SELECT item_nbr, family, unnest((SELECT list(DISTINCT date) FROM daily_sales)) AS date
    FROM products WHERE family IS NOT NULL
) LEFT JOIN {DEDUPED_SALES} USING (date, item_nbr)
GROUP BY ALL
"""

FAMILY_SALES_PIVOT = f"""
SELECT date, coalesce(families, []) AS families, coalesce(totals, []) AS totals
FROM (SELECT DISTINCT date FROM daily_sales) LEFT JOIN (
    SELECT date, list(family ORDER BY family) AS families, list(unit_sales ORDER BY family) AS totals
    FROM ({FAMILY_DAILY_SALES}) GROUP BY date
) USING (date)
"""

FAMILY_CORRELATION = f"""
WITH totals AS ({FAMILY_DAILY_SALES})
SELECT a.family AS family_a, b.family AS family_b, count(*) AS n_days,
    CASE WHEN count(DISTINCT a.unit_sales) > 1 AND count(DISTINCT b.unit_sales) > 1
        THEN corr(a.unit_sales, b.unit_sales) END AS correlation
FROM totals a JOIN totals b USING (date) GROUP BY ALL
"""
