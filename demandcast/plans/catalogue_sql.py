"""DuckDB reference queries for the catalogue jobs."""


def _code(column: str) -> str:
    rank_expr = f"dense_rank() OVER (ORDER BY {column} NULLS LAST)"
    return f"CASE WHEN {column} IS NOT NULL THEN CAST({rank_expr} - 1 AS INT) END AS {column}_code"


def _indicators_sql(table: str, columns: list[str]) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT *, {index} AS part, '{column}_' || {column} AS indicator FROM {table} WHERE {column} IS NOT NULL"
        for index, column in enumerate(columns)
    )
    return f"""(
        SELECT *, CAST(dense_rank() OVER (ORDER BY part, indicator) - 1 AS INT) AS position,
            CAST(count(DISTINCT indicator) OVER () AS INT) AS width
        FROM ({union_sql})
    )"""


LABEL_ENCODE_PRODUCTS = (
    f"SELECT item_nbr, {_code('family')}, class, perishable, weight FROM products"
)

LABEL_ENCODE_STORES = f"SELECT store_nbr, {_code('city')}, {_code('state')}, {_code('type')}, cluster FROM stores"

ONE_HOT_PRODUCTS = f"""
SELECT item_nbr, indicator, position, width, perishable FROM {_indicators_sql("products", ["family", "class"])}
"""

ONE_HOT_STORES = f"""
SELECT store_nbr, indicator, position, width FROM {_indicators_sql("stores", ["city", "type", "cluster"])}
"""

PERISHABLE_BY_FAMILY = """
SELECT family, count(*) FILTER (perishable = 1) AS n_perishable, count(*) FILTER (perishable = 0) AS n_not_perishable
FROM products WHERE family IS NOT NULL GROUP BY family
"""
