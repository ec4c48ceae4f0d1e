"""Tests for forecast blending and blend weight optimisation against an exhaustive grid search."""

import numpy as np
import pytest
from demandcast.plans.delivery import fit_blend_weight
from demandcast.plans.sql_fragments import DEDUPED_FORECASTS, DEDUPED_SALES
from tests.support import connect, collect_sorted_rows


def compute_errors_by_blend_weight(rows) -> np.ndarray:
    forecast_a, forecast_b, actual, sample_weights = np.maximum(np.array(rows), 0).T
    blend_weights = np.arange(1001)[:, None] / 1000
    log_errors = np.log1p(
        blend_weights * forecast_a + (1 - blend_weights) * forecast_b
    ) - np.log1p(actual)
    return np.sqrt(np.average(log_errors**2, axis=1, weights=sample_weights))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_blend_weight_matches_grid_search_on_trial_runs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT a.unit_sales, b.unit_sales, sale.unit_sales, weight
        FROM {DEDUPED_SALES} sale JOIN products USING (item_nbr) JOIN {DEDUPED_FORECASTS} a USING (id) JOIN {DEDUPED_FORECASTS} b USING (id)
        WHERE a.run_name = 'trial_1' AND b.run_name = 'trial_2'
    """
    rows = [row for row in connect(data_dir).sql(query).fetchall() if None not in row]
    errors = compute_errors_by_blend_weight(rows)
    expected = (len(rows), errors[400], errors.argmin() / 1000, errors.min())
    assert collect_sorted_rows(fit_blend_weight(spark, data_dir)) == [
        pytest.approx(expected, rel=1e-9)
    ]


def test_empty_input_returns_null_blend_weight(spark, empty):
    assert collect_sorted_rows(fit_blend_weight(spark, empty)) == [
        (0, None, None, None)
    ]
