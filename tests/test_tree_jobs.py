"""Tests for the output rows and holdout accuracy of the tree model jobs.

Most jobs train only a few trees unless ``--all-trees`` is given. The accuracy thresholds are the same either way.
"""

import inspect

import numpy as np
import pytest

from demandcast.models import tree_models
from demandcast.models.stored_model import StoredModel
from demandcast.models.workflow import SharedGrid
from demandcast.periods import DEFAULT_SCHEDULE
from demandcast.plans.baselines_sql import FORECAST_MEAN_LOG, FORECAST_PROMO_MEAN_LOG
from demandcast.plans.datasets_sql import SPLIT_KNOWN_UNKNOWN
from demandcast.plans.features_sql import FEATURES_ATTRIBUTE_MODEL, HORIZON_FEATURES
from demandcast.plans.sql_fragments import (
    DIMENSION_JOINS,
    WEIGHTED_RMSLE,
    LONG_FOLDS,
    grid,
)
from demandcast.sources.tables import TableCatalog
from tests.awkward_tables import build_edge_case_tables
from tests.support import assert_matches_sql, connect, collect_sorted_rows, write_tables

SMALL_TREE_COUNT = 4
SHARED_GRID = f"""
    SELECT *, if(date <= train_end, 'train', 'validation') AS role
    FROM {grid()} {DIMENSION_JOINS} JOIN {LONG_FOLDS} ON date BETWEEN train_start AND validation_end
"""
MODELLED = f"SELECT id, id IN (SELECT id FROM horizon {DIMENSION_JOINS}) AS modelled FROM horizon"

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward"])


@pytest.fixture
def size(request):
    return (
        {} if request.config.getoption("--all-trees") else {"rounds": SMALL_TREE_COUNT}
    )


def query(data_dir, sql, result_df):
    connection = connect(data_dir)
    connection.register("result", result_df.toArrow())
    return connection.sql(sql).fetchall()


def compute_mean_baseline_errors(data_dir, cells_sql):
    sql = f"""
        WITH cells AS ({cells_sql})
        SELECT {WEIGHTED_RMSLE} FROM cells JOIN (
            SELECT fold, sum(weight * log_sales) / sum(weight) AS prediction FROM cells WHERE role = 'train' GROUP BY 1
        ) USING (fold) WHERE role = 'validation' GROUP BY fold ORDER BY fold
    """
    return np.ravel(connect(data_dir).sql(sql).fetchall())


@pytest.mark.parametrize(
    "model",
    [tree_models.FINAL_LAG_MODEL, tree_models.ENCODED_MODEL, tree_models.ORDINAL_MODEL],
)
def test_refit_examples_match_full_grid_and_horizon_features_match_sql(
    spark, awkward, model
):
    tables = TableCatalog(spark, awkward)
    schedule = DEFAULT_SCHEDULE
    feature_names = model.history.names
    full_grid, refit_grid = (
        SharedGrid.load(tables, model, schedule, period)
        for period in (None, schedule.refit)
    )
    assert collect_sorted_rows(refit_grid.examples(schedule.refit)) == list(
        map(pytest.approx, collect_sorted_rows(full_grid.examples(schedule.refit)))
    )
    columns = ", ".join(
        f"coalesce({name}, 0) AS {name}" if model.zero_filled else name
        for name in feature_names
    )
    for shared_grid in full_grid, refit_grid:
        features_df = shared_grid.future_examples(tables["horizon"]).select(
            "id", *feature_names
        )
        assert_matches_sql(
            features_df, f"SELECT id, {columns} FROM ({HORIZON_FEATURES})", awkward
        )


def test_stored_model_preserves_config_and_encodings_when_products_are_added(
    spark, awkward, tmp_path
):
    model = tree_models.ORDINAL_MODEL.adjusted(2, ["state"])
    tables = build_edge_case_tables()
    StoredModel.fit(TableCatalog(spark, awkward), model, DEFAULT_SCHEDULE).save(
        str(tmp_path / "model")
    )
    loaded_model = StoredModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.model == model
    extended_dir = write_tables(
        tmp_path / "grown",
        tables | {"products": [*tables["products"], (-777, "!first", 1, 0, 1.0)]},
    )
    before_df, after_df = (
        loaded_model.history(TableCatalog(spark, path), DEFAULT_SCHEDULE).dimensions[0]
        for path in (awkward, extended_dir)
    )
    assert collect_sorted_rows(
        after_df.filter("item_nbr <> -777")
    ) == collect_sorted_rows(before_df)
