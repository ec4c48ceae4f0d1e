"""Tests for gradient-boosted trees on small synthetic datasets with a known signal."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor

from demandcast.models import tree_inputs, tree_rows
from demandcast.models.boosting import BoostingParams, fit_trees
from demandcast.models.tree_inputs import FeatureColumns

SCHEMA = "kind string, size double, log_sales double, weight double"
CATEGORICAL_INPUTS = FeatureColumns(categories=("kind",), numbers=("size",))
ONE_HOT_INPUTS = FeatureColumns(indicators=("kind",), numbers=("size",))


def predictions(model, df):
    return [row.prediction for row in model.predict(df).collect()]


def make_noisy_df(spark, seed):
    rng = np.random.default_rng(seed)
    kinds = rng.integers(6, size=300)
    sizes = rng.uniform(size=300)
    labels = kinds % 3 + 2 * sizes + rng.normal(size=300)
    return spark.createDataFrame(
        zip(map(str, kinds), sizes.tolist(), labels.tolist(), [1.0, 3.0] * 150), SCHEMA
    )


@pytest.mark.parametrize(
    ("errors", "trained"),
    [
        ([9, 8, 7, 6, 5, 4, 3], 6),
        ([1, 1, 1, 0], 3),
        ([3, 4, 2, 2, 2, 0], 5),
        ([2, 3, 4], 3),
    ],
)
def test_boosting_ends_on_early_stopping_or_max_rounds(errors, trained):
    pending_rounds = [
        BoostingParams(rounds=6, patience=2).rounds_due(errors[:n_completed])
        for n_completed in range(trained + 1)
    ]
    assert all(
        0 < n_pending <= trained - n_completed
        for n_completed, n_pending in enumerate(pending_rounds[:-1])
    )
    assert pending_rounds[-1] == 0


@pytest.mark.parametrize("inputs", [CATEGORICAL_INPUTS, ONE_HOT_INPUTS])
def test_leaf_predicts_weighted_mean_and_null_is_distinct_value(spark, inputs):
    rows = [
        ("null", 1.0, 0.0, 3.0),
        ("null", 1.0, 4.0, 1.0),
        (None, 1.0, 5.0, 1.0),
        (None, None, 9.0, 1.0),
    ]
    train_df = spark.createDataFrame(rows, SCHEMA)
    model = fit_trees(train_df, inputs, BoostingParams(rounds=1, min_leaf_rows=0))
    assert predictions(model, train_df) == pytest.approx([1, 1, 5, 9])
    assert model.split_counts() == {"kind": 1, "size": 1}
    assert np.isfinite(
        predictions(
            model, spark.createDataFrame([("never seen", 1e9, 0.0, 1.0)], SCHEMA)
        )
    ).all()


@pytest.mark.parametrize(("n_rare", "expected"), [(19, 1.9), (21, 10.0)])
def test_min_leaf_rows_is_enforced_regardless_of_weight_scale(spark, n_rare, expected):
    rows = [("rare", 0.0, 10.0, 1e-3)] * n_rare + [("usual", 0.0, 0.0, 1e-3)] * (
        100 - n_rare
    )
    train_df = spark.createDataFrame(rows, SCHEMA)
    assert predictions(
        fit_trees(train_df, CATEGORICAL_INPUTS, BoostingParams(rounds=1)), train_df
    )[0] == pytest.approx(expected)


def test_later_trees_reduce_residual_by_learning_rate(spark):
    rows = [
        (kind, size, base + size, 1.0)
        for kind, base in (("a", 0.0), ("b", 10.0))
        for size in (0.0, 2.0)
    ]
    train_df = spark.createDataFrame(rows, SCHEMA)
    model = fit_trees(
        train_df,
        CATEGORICAL_INPUTS,
        BoostingParams(rounds=2, depth=1, rate=0.1, min_leaf_rows=0),
    )
    assert predictions(model, train_df) == pytest.approx([0.9, 1.1, 10.9, 11.1])


def test_incremental_training_matches_fixed_round_training(spark):
    train_df = make_noisy_df(spark, 1)
    params = BoostingParams(rounds=12, depth=2)
    incremental_model, fixed_model = (
        fit_trees(train_df, CATEGORICAL_INPUTS, params, validation_df)
        for validation_df in (train_df, None)
    )
    assert incremental_model.rounds == 12
    assert incremental_model.split_counts() == fixed_model.split_counts()
    assert predictions(incremental_model, make_noisy_df(spark, 3)) == pytest.approx(
        predictions(fixed_model, make_noisy_df(spark, 3))
    )


@pytest.mark.parametrize(("n_each", "expected"), [(19, 5.0), (20, 10.0)])
def test_min_leaf_rows_is_enforced_on_small_datasets(spark, n_each, expected):
    train_df = spark.createDataFrame(
        [("a", 0.0, 10.0, 1.0), ("b", 0.0, 0.0, 1.0)] * n_each, SCHEMA
    )
    assert predictions(
        fit_trees(train_df, CATEGORICAL_INPUTS, BoostingParams(rounds=1)), train_df
    )[0] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.0), ([("a", 1.0, 2.5, 1.0)], 2.5)]
)
def test_trains_on_empty_or_single_row_input(spark, rows, expected):
    train_df = spark.createDataFrame(rows, SCHEMA)
    test_df = spark.createDataFrame([("b", None, 1.0, 1.0)], SCHEMA)
    for inputs in (CATEGORICAL_INPUTS, ONE_HOT_INPUTS):
        model = fit_trees(
            train_df, inputs, BoostingParams(rounds=2), validation=train_df
        )
        assert predictions(model, test_df) == pytest.approx([expected])


@pytest.mark.parametrize("as_on_large_tables", [False, True])
def test_predictions_match_mllib_gbt(spark, monkeypatch, as_on_large_tables):
    if as_on_large_tables:
        monkeypatch.setattr(tree_rows, "_ROWS_PER_JOINT_BIN", 0.01)
        monkeypatch.setattr(tree_rows, "_MAX_COLLECTED_TASKS", 1)
        monkeypatch.setattr(tree_rows, "_CACHES_PER_CHECKPOINT", 1)
    train_df = make_noisy_df(spark, 1)
    test_df = make_noisy_df(spark, 3)
    stages = [
        StringIndexer(inputCol="kind", outputCol="code", handleInvalid="keep"),
        VectorAssembler(inputCols=["code", "size"], outputCol="features"),
        # MLlib fits each tree to twice the residual.
        GBTRegressor(
            labelCol="log_sales",
            weightCol="weight",
            maxIter=7,
            maxDepth=3,
            maxBins=128,
            stepSize=0.05,
        ),
    ]
    stages[-1].setMinWeightFractionPerNode(20 / 300)
    expected = [
        row.prediction
        for row in Pipeline(stages=stages).fit(train_df).transform(test_df).collect()
    ]
    assert predictions(
        fit_trees(train_df, CATEGORICAL_INPUTS, BoostingParams(rounds=7, depth=3)),
        test_df,
    ) == pytest.approx(expected)


def test_each_extra_round_runs_one_job_per_level_without_leaking_cached_rdds(spark):
    sc = spark.sparkContext
    train_df = make_noisy_df(spark, 1)
    initial_rdd_ids = set(sc._jsc.getPersistentRDDs())

    def count_training_jobs(rounds):
        sc.setLocalProperty("spark.jobGroup.id", f"{rounds} rounds")
        fit_trees(
            train_df,
            CATEGORICAL_INPUTS,
            BoostingParams(rounds=rounds, depth=2),
            validation=train_df,
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(f"{rounds} rounds"))

    assert count_training_jobs(6) - count_training_jobs(1) == 5 * 2
    assert set(sc._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_split_thresholds_cover_all_values_despite_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(tree_inputs, "_THRESHOLD_ROWS", 40)
    rows = [("a", float(size), float(size), 1.0) for size in range(4)]
    model = fit_trees(
        spark.createDataFrame(rows * 200, SCHEMA),
        CATEGORICAL_INPUTS,
        BoostingParams(rounds=1),
    )
    assert predictions(model, spark.createDataFrame(rows, SCHEMA)) == pytest.approx(
        [0, 1, 2, 3]
    )


def test_supports_categorical_cardinality_above_256(spark):
    train_df = spark.createDataFrame(
        [(str(kind), 0.0, float(kind % 2), 1.0) for kind in range(600)], SCHEMA
    )
    assert predictions(
        fit_trees(train_df, CATEGORICAL_INPUTS, BoostingParams(rounds=1, depth=1)),
        train_df,
    ) == pytest.approx([0, 1] * 300)
