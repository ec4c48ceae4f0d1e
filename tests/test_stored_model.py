"""Tests for the I/O cost of fitting a stored model."""

from unittest.mock import patch

from demandcast.models.stored_model import StoredModel
from demandcast.models.tree_models import FINAL_LAG_MODEL, TreeModel
from demandcast.periods import DEFAULT_SCHEDULE
from demandcast.sources.tables import TableCatalog


def test_training_does_not_rescan_sales_files(spark, awkward):
    with patch.object(TreeModel, "fit") as mock_fit:
        StoredModel.fit(TableCatalog(spark, awkward), FINAL_LAG_MODEL, DEFAULT_SCHEDULE)
    [train_df] = mock_fit.call_args.args
    assert train_df.count()
    assert not [file for file in train_df.inputFiles() if "daily_sales" in file]
