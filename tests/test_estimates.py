"""Tests that approximate profiles stay within their documented error bounds."""

import pytest

from demandcast.operators.profiling import estimate_medians, estimate_monthly_counts
from demandcast.plans.profiles import approx_median_sales, approx_sales_profile
from demandcast.plans.sql_fragments import DEDUPED_SALES
from tests.support import connect, collect_sorted_rows

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


@parametrize_datasets
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_counts = connect(input_dir).sql("""
        SELECT CAST(date_trunc('month', date) AS DATE), count(*), count(DISTINCT item_nbr),
            count(DISTINCT (store_nbr, item_nbr)), count(DISTINCT (date, store_nbr, item_nbr))
        FROM daily_sales GROUP BY 1 ORDER BY 1
    """)
    for actual, expected in zip(
        collect_sorted_rows(approx_sales_profile(spark, input_dir)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


@parametrize_datasets
def test_approx_medians_are_within_rank_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    groups = connect(input_dir).sql(f"""
        SELECT store_nbr, family, count(*), list(unit_sales) FROM {DEDUPED_SALES} JOIN products USING (item_nbr)
        WHERE family IS NOT NULL AND unit_sales IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
    """)
    estimates = collect_sorted_rows(approx_median_sales(spark, input_dir))
    for (*actual, median), (*expected, values) in zip(
        estimates, groups.fetchall(), strict=True
    ):
        assert actual == expected
        assert sum(value <= median for value in values) >= 0.499 * len(values)
        assert sum(value >= median for value in values) >= 0.499 * len(values)


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    sales_df = spark.range(300_000).selectExpr(
        "DATE '2017-08-01' + CAST(id % 3 AS INT) AS date",
        "id DIV 3 % 2 AS store_nbr",
        "id DIV 6 AS item_nbr",
        "CAST(id AS DOUBLE) AS unit_sales",
    )
    assert estimate_monthly_counts(sales_df).first()[2:] == pytest.approx(
        (50_000, 100_000, 300_000), rel=0.03
    )
    medians = [
        row.median_sales for row in estimate_medians(sales_df, ["store_nbr"]).collect()
    ]
    assert medians == pytest.approx([150_000] * 2, abs=300)
