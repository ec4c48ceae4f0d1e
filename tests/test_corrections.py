"""Tests for upserting the sales feed and reissuing a forecast from the corrected sales."""

import re

import pytest

from demandcast.operators.forecasts import require_valid_forecast
from demandcast.plans.ingest import upsert_sales_feed
from demandcast.plans.reissue import reissue_forecast
from demandcast.plans.reissue_sql import REISSUE_FORECAST
from demandcast.sources.schemas import FORECAST_SCHEMA


def test_upsert_copies_unchanged_rows_without_window_or_shuffle(
    spark, sample, tmp_path, written_plans
):
    upsert_sales_feed(spark, sample, str(tmp_path))
    [rewrite_plan] = [plan for plan in written_plans if "LeftAnti" in plan]
    assert "Window" not in rewrite_plan
    assert not re.search(
        r"\bExchange",
        rewrite_plan[: rewrite_plan.index("Union")]
        + rewrite_plan[rewrite_plan.index("LeftAnti") :],
    )


def test_repeated_upsert_writes_no_new_files(spark, awkward, tmp_path):
    upsert_sales_feed(spark, awkward, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    upsert_sales_feed(spark, awkward, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, -1.0)], [(0, 1.0)] * 2, [(0, 1.0), (1, 1.0)]]
)
def test_invalid_forecast_is_rejected(spark, rows):
    with pytest.raises(ValueError, match="cannot be delivered"):
        require_valid_forecast(
            spark.createDataFrame(rows, FORECAST_SCHEMA), spark.range(1)
        )
