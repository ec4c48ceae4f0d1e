"""Tests for feature reuse across training passes and column pruning before scoring."""

import re
from unittest.mock import patch

import pytest

from demandcast.models.tree_models import (
    ENCODED_MODEL,
    LAG_MODEL,
    ORDINAL_MODEL,
    TreeModel,
)
from demandcast.models.workflow import SharedGrid
from demandcast.operators.panel import LOGS
from demandcast.periods import DEFAULT_SCHEDULE, TRAIN, VALIDATION
from demandcast.sources.tables import TableCatalog
from tests.support import get_executed_plan, collect_sorted_rows


def load_checkpointed_grid(spark, input_dir, model):
    return SharedGrid.load(
        TableCatalog(spark, input_dir), model, DEFAULT_SCHEDULE
    ).checkpointed()


def assert_rows_approx_equal(actual_df, expected_df):
    assert not re.search("Exchange|Join|lambdafunction", get_executed_plan(actual_df))
    assert actual_df.dtypes == expected_df.dtypes
    assert (
        collect_sorted_rows(actual_df)
        == list(map(pytest.approx, collect_sorted_rows(expected_df)))
        != []
    )


def test_fold_inputs_do_not_recompute_mean_encodings(spark, awkward):
    grid = load_checkpointed_grid(spark, awkward, ENCODED_MODEL)
    fold = grid.folds[-1]
    with patch.object(TreeModel, "fit") as mock_fit:
        grid.fit_folds([fold])
    for df, split in zip(mock_fit.call_args.args, (TRAIN, VALIDATION), strict=True):
        assert_rows_approx_equal(df, grid.fold_examples(fold, split))


def get_scoring_input_columns(scored_df):
    nodes = [scored_df._jdf.queryExecution().sparkPlan()]
    while (node := nodes.pop()).nodeName() != "ArrowEvalPython":
        nodes += map(node.children().apply, range(node.children().size()))
    return list(node.child().schema().fieldNames())


def test_predict_prunes_series_array_before_scoring(spark, awkward):
    model = LAG_MODEL.adjusted(rounds=1)
    examples_df = load_checkpointed_grid(spark, awkward, model).examples(
        DEFAULT_SCHEDULE.refit
    )
    scored_df = model.fit(examples_df).predict(examples_df)
    assert LOGS not in get_scoring_input_columns(scored_df)
    assert scored_df.columns == [*examples_df.columns, "prediction"]
    assert [row[:-1] for row in collect_sorted_rows(scored_df)] == collect_sorted_rows(
        examples_df
    )


def test_refit_input_does_not_recompute_mean_encodings(spark, awkward):
    grid = load_checkpointed_grid(spark, awkward, ENCODED_MODEL)
    with patch.object(TreeModel, "fit") as mock_fit:
        grid.refit()
    assert_rows_approx_equal(
        *mock_fit.call_args.args, grid.examples(DEFAULT_SCHEDULE.refit)
    )


def test_forecast_prunes_series_array_before_scoring(spark, awkward):
    grid = load_checkpointed_grid(spark, awkward, ORDINAL_MODEL.adjusted(rounds=1))
    assert LOGS not in get_scoring_input_columns(
        grid.forecast(grid.refit(), TableCatalog(spark, awkward)["horizon"])
    )
