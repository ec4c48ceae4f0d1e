"""Schemas and keys of the input tables.

A *pair* is a (store, item) combination, and a *cell* is a (date, store, item) combination.
"""

from __future__ import annotations

PAIR_KEY = ["store_nbr", "item_nbr"]
CELL_KEY = ["date", *PAIR_KEY]
SALES_COLUMNS = ["id", *CELL_KEY, "unit_sales", "onpromotion"]

SALES_SCHEMA = "id bigint, date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion boolean"
HORIZON_SCHEMA = (
    "id bigint, date date, store_nbr bigint, item_nbr bigint, onpromotion boolean"
)
FEED_SCHEMA = (
    "line_id bigint, file_name string, received_at timestamp_ntz, raw_line string"
)
FORECAST_SCHEMA = "id bigint, unit_sales double"

TABLE_SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "sales_feed": FEED_SCHEMA,
    "horizon": HORIZON_SCHEMA,
    "products": "item_nbr bigint, family string, class int, perishable int, weight double",
    "stores": "store_nbr bigint, city string, state string, type string, cluster int",
    "store_transactions": "date date, store_nbr bigint, transactions bigint",
    "holidays": "date date, locale string, locale_name string, description string",
    "oil_prices": "date date, price double",
    "forecast_template": FORECAST_SCHEMA,
    "stored_forecasts": "id bigint, run_name string, unit_sales double",
}

# Tables loaded without transformation, mapped to their unique join key (empty if there is none).
PLAIN_TABLE_KEYS = {
    "products": ["item_nbr"],
    "stores": ["store_nbr"],
    "store_transactions": ["date", "store_nbr"],
    "holidays": [],
    "oil_prices": ["date"],
    "forecast_template": ["id"],
}
