"""Save and load a fitted tree model with everything needed to score a forecast horizon in a later session."""

from __future__ import annotations

import json
import posixpath
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from demandcast.models.boosting import BoostingParams, FittedTrees
from demandcast.models.tree_inputs import Bins, FeatureColumns
from demandcast.models.tree_models import TreeModel
from demandcast.models.workflow import SharedGrid
from demandcast.operators.history import HistoryFeatures, MeanEncoding
from demandcast.operators.reshape import create_literal_table
from demandcast.periods import Blocks, Schedule
from demandcast.sources.tables import TableCatalog
from demandcast.sources.versions import VersionedFolder

_CATALOGUE = ("products", "stores")


@dataclass(frozen=True)
class StoredModel:
    """Fitted ``trees`` together with their ``model`` configuration and dimension tables.

    ``catalogue`` holds the item and store tables as of training. Attributes are label-encoded against it,
    so new values do not change existing codes.
    """

    model: TreeModel
    trees: FittedTrees
    catalogue: tuple[DataFrame, DataFrame]

    @classmethod
    def fit(
        cls, tables: TableCatalog, model: TreeModel, schedule: Schedule
    ) -> StoredModel:
        """Train on the latest three half-months."""
        grid = SharedGrid.load(tables, model, schedule, schedule.refit).checkpointed()
        return cls(model, grid.refit(), tuple(tables[name] for name in _CATALOGUE))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredModel:
        """Load the latest model version saved at ``path``."""
        model_dir = VersionedFolder(spark, path)
        version = model_dir.current()
        if not version.number:
            raise FileNotFoundError(f"no model has been saved to {path}")
        folder = model_dir.locate(*version.folders)
        model = _model_from_settings(version.notes)
        trees = _trees_from_json(
            model.inputs, spark.read.text(posixpath.join(folder, "trees")).first().value
        )
        return cls(
            model,
            trees,
            tuple(
                spark.read.parquet(posixpath.join(folder, name)) for name in _CATALOGUE
            ),
        )

    def save(self, path: str) -> None:
        """Atomically replace the model at ``path``."""
        spark = self.catalogue[0].sparkSession
        model_dir = VersionedFolder(spark, path)
        previous_version = model_dir.current()
        folder = previous_version.next_folder()
        create_literal_table(
            spark, [[_trees_to_json(self.trees)]], "value string"
        ).write.text(model_dir.locate(f"{folder}/trees"))
        for name, dimension_df in zip(_CATALOGUE, self.catalogue):
            dimension_df.write.parquet(model_dir.locate(f"{folder}/{name}"))
        model_dir.commit(previous_version, [folder], asdict(self.model))

    def history(self, tables: TableCatalog, schedule: Schedule) -> SharedGrid:
        """Load recent sales from ``tables`` as the grid this model uses to score a forecast horizon."""
        return SharedGrid.load(
            tables, self.model, schedule, schedule.recent, coded_like=self.catalogue
        )


def _trees_to_json(trees: FittedTrees) -> str:
    return json.dumps(
        {"bins": asdict(trees.bins), "ensemble": trees.ensemble},
        default=np.ndarray.tolist,
    )


def _trees_from_json(inputs: FeatureColumns, json_text: str) -> FittedTrees:
    def parse_split(feature: int, left: int | list[bool]) -> tuple:
        return feature, left if isinstance(left, int) else np.array(left)

    payload = json.loads(json_text)
    ensemble = [
        (
            {int(node): parse_split(*rule) for node, rule in splits.items()},
            np.array(values),
        )
        for splits, values in payload["ensemble"]
    ]
    return FittedTrees(inputs, Bins(**payload["bins"]), ensemble)


def _model_from_settings(settings: dict) -> TreeModel:
    history = settings["history"]
    encodings = tuple(
        MeanEncoding(tuple(spec["keys"]), Blocks(**spec["blocks"]))
        for spec in history["means"]
    )
    parsed_fields = {
        "boosting": BoostingParams(**settings["boosting"]),
        "history": HistoryFeatures(tuple(history["lags"]), encodings),
        "attributes": tuple(settings["attributes"]),
    }
    return TreeModel(**settings | parsed_fields)
