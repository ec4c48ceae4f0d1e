"""Tests for grid densification, lag features and mean encodings against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from demandcast.models.tree_models import ONE_WEEK_MEANS, SEVEN_LAGS, TWO_WEEK_MEANS
from demandcast.operators.grid import densify, grid_pairs
from demandcast.operators.history import HistoryFeatures, mean_encodings
from demandcast.operators.panel import Panel
from demandcast.periods import ALL_TIME, DEFAULT_SCHEDULE, Blocks
from demandcast.sources.schemas import CELL_KEY, HORIZON_SCHEMA, SALES_SCHEMA
from demandcast.sources.tables import TableCatalog
from tests.support import august, collect_sorted_rows

ROWS = [
    (1, august(1), 1, 10, 3.0, False),
    (2, august(2), 1, 10, 7.0, True),
    (3, august(4), 1, 10, -2.0, None),
    (4, august(4), 2, 20, 15.0, False),
]


@pytest.fixture
def sales(spark):
    return spark.createDataFrame(ROWS + ROWS[:1], SALES_SCHEMA)


def test_densify_adds_missing_cells_and_preserves_dates_and_totals(sales):
    rows = densify(sales).collect()
    assert len(rows) == 12
    assert {row.date for row in rows} == {august(1), august(2), august(4)}
    assert sum(row.id is None for row in rows) == 8
    assert sum(row.unit_sales for row in rows) == 23
    assert sum(row.onpromotion for row in rows) == 1


def test_densify_is_idempotent(sales):
    assert collect_sorted_rows(densify(densify(sales))) == collect_sorted_rows(
        densify(sales)
    )


@pytest.mark.parametrize(
    "rival", [(9, *ROWS[0][1:]), (*ROWS[0][:4], None, False), (*ROWS[0][:5], None)]
)
def test_conflicting_duplicates_raise_even_on_count(spark, rival):
    with pytest.raises(Exception, match="store 1 and item 10 have differing"):
        densify(spark.createDataFrame([*ROWS, rival], SALES_SCHEMA)).count()


def test_grid_pairs_are_unchanged_above_max_listed_stores(spark):
    sales_df = spark.range(90).selectExpr("id % 70 AS store_nbr", "-id AS item_nbr")
    expected = sorted((store, -item) for store in range(70) for item in range(90))
    assert collect_sorted_rows(grid_pairs(sales_df, max_listed_stores=69)) == expected
    assert collect_sorted_rows(grid_pairs(sales_df, max_listed_stores=70)) == expected


def test_lags_count_calendar_days_not_rows(sales):
    features = HistoryFeatures(lags=(1, 2))
    features_df = features.for_cells(Panel.grid(sales), ALL_TIME, august(4)).filter(
        "store_nbr = 1 AND item_nbr = 10"
    )
    assert collect_sorted_rows(features_df.select("date", *features.names)) == [
        (august(1), None, None),
        (august(2), pytest.approx(math.log(4)), None),
        (august(4), None, pytest.approx(math.log(8))),
    ]


def test_mean_encodings_include_zero_sales_and_are_null_for_unseen_keys(spark, sales):
    blocks = Blocks(days=2, count=2, history_days=2, scoring_days=4)
    features = HistoryFeatures(
        means=mean_encodings(
            [["item_nbr"], ["item_nbr", "onpromotion"], ["store_nbr"]], blocks
        )
    )
    horizon_df = spark.createDataFrame(
        [(1, august(5), 3, 10, True), (2, august(5), 2, 20, True)], HORIZON_SCHEMA
    )
    assert collect_sorted_rows(
        features.for_future(horizon_df, Panel.grid(sales), august(4)).select(
            "id", *features.names
        )
    ) == [
        pytest.approx((1, math.log(32) / 6, math.log(8), None)),
        pytest.approx((2, math.log(16) / 6, None, math.log(16) / 6)),
    ]


def test_sales_after_cutoff_do_not_leak_into_features(spark, sample):
    schedule = DEFAULT_SCHEDULE
    fold = DEFAULT_SCHEDULE.long_folds[1]
    features = HistoryFeatures(SEVEN_LAGS, TWO_WEEK_MEANS + ONE_WEEK_MEANS)
    original_df = TableCatalog(spark, sample).sales(schedule.modelling)
    altered_df = original_df.withColumn(
        "unit_sales",
        when(col("date") <= fold.train.last, original_df.unit_sales).otherwise(500.0),
    )

    def collect_features(sales_df, cutoff):
        features_df = features.for_cells(
            Panel.grid(sales_df), fold.validation, schedule.as_of, cutoff
        )
        return collect_sorted_rows(
            features_df.select(
                *CELL_KEY, *(F.round(name, 9) for name in features.names)
            )
        )

    assert collect_features(original_df, fold.train.last) == collect_features(
        altered_df, fold.train.last
    )
    assert collect_features(original_df, None) != collect_features(altered_df, None)
