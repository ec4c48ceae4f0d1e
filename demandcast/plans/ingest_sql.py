"""DuckDB reference queries for the ingestion jobs."""

from demandcast.plans.sql_fragments import (
    DAY_INDEX,
    CLASSIFIED_LINES,
    LATEST_LINES,
    DEDUPED_SALES,
    VALID_LINES,
)

_CLEAN_SALES = f"(SELECT * REPLACE (coalesce(onpromotion, false) AS onpromotion) FROM {DEDUPED_SALES})"

PREPARE_SALES = f"SELECT *, {DAY_INDEX} FROM {_CLEAN_SALES}"

PREPARE_HORIZON = f"SELECT *, {DAY_INDEX} FROM horizon"

LOAD_DATE_RANGE = f"{PREPARE_SALES} WHERE day_index BETWEEN 1554 AND 1687"

QUARANTINE_FEED_LINES = f"SELECT line_id, file_name, raw_line, reason FROM {CLASSIFIED_LINES} WHERE reason IS NOT NULL"

INGEST_SALES_FEED = f"SELECT * EXCLUDE (received_at), {DAY_INDEX} FROM {VALID_LINES}"

UPSERT_SALES_FEED = f"""
SELECT * EXCLUDE (line_id) FROM {LATEST_LINES}
UNION ALL
SELECT * FROM {_CLEAN_SALES} ANTI JOIN {LATEST_LINES} USING (date, store_nbr, item_nbr)
"""
