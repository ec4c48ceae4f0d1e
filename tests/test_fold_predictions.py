"""Tests for scoring a fold's validation set."""

from unittest.mock import patch

from demandcast.models.boosting import BoostingParams, FittedTrees, fit_trees
from demandcast.models.tree_inputs import FeatureColumns
from demandcast.models.tree_models import EXAMPLE_COLUMNS
from demandcast.models.workflow import FoldFit
from tests.support import collect_sorted_rows


def test_scores_distinct_features_once_and_keeps_rows_with_nulls(spark):
    examples_df = spark.range(600).selectExpr(
        "date'2017-08-01' AS date",
        "1 AS store_nbr",
        "id AS item_nbr",
        "double(id % 6) AS log_sales",
        "double(1) AS weight",
        "nullif(id % 3, 0) AS class",
        "if(id % 2 = 0, 'Bread', NULL) AS family",
    )
    model = fit_trees(
        examples_df,
        FeatureColumns(categories=("class", "family")),
        BoostingParams(rounds=1),
    )
    with patch.object(
        FittedTrees, "predict", autospec=True, side_effect=FittedTrees.predict
    ) as mock_predict:
        result_df = FoldFit(model, examples_df).predictions()
    assert [call.args[1].count() for call in mock_predict.call_args_list] == [6]
    columns = [*EXAMPLE_COLUMNS, "prediction"]
    assert collect_sorted_rows(result_df[columns]) == collect_sorted_rows(
        model.predict(examples_df)[columns]
    )
