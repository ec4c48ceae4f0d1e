"""Jobs that build lag features, mean encodings and model training tables.

All jobs start from the dense grid of the modelling window: one row per trading day, store and item seen in it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, when

from demandcast.models import tree_models
from demandcast.models.tree_models import (
    PAIR_PROMOTION_KEYS,
    ONE_WEEK_MEANS,
    SEVEN_LAGS,
    TWO_WEEK_MEANS,
    TreeModel,
)
from demandcast.models.workflow import SeparateGrids, SharedGrid
from demandcast.operators.attributes import (
    ATTRIBUTES,
    ITEM_ATTRIBUTES,
    STORE_ATTRIBUTES,
    add_attributes,
)
from demandcast.operators.history import (
    HistoryFeatures,
    MeanEncoding,
    lag_name,
    mean_encodings,
    means_by_attribute,
)
from demandcast.operators.panel import Panel
from demandcast.operators.reshape import union_with_label
from demandcast.periods import (
    DEFAULT_SCHEDULE,
    LONG_HISTORY_BLOCKS,
    TWO_WEEK_BLOCKS,
    Period,
    Schedule,
    span_of_folds,
)
from demandcast.sources.schemas import CELL_KEY, PAIR_KEY
from demandcast.sources.tables import TableCatalog


def add_lags(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Add log sales lagged 12 to 18 calendar days per store-item pair. Lags on non-trading days are null."""
    features = HistoryFeatures(SEVEN_LAGS)
    return _build_grid_features(
        TableCatalog(spark, data_dir), features, schedule
    ).select(*CELL_KEY, "log_sales", *features.names)


def two_week_block_means(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Mean-encode each row using log sales from the preceding two-week block."""
    return _compute_block_means(TableCatalog(spark, data_dir), TWO_WEEK_MEANS, schedule)


def one_week_block_means(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Mean-encode each row using log sales from the one-week block two weeks earlier."""
    return _compute_block_means(TableCatalog(spark, data_dir), ONE_WEEK_MEANS, schedule)


def attribute_block_means(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Mean-encode each attribute using the previous block's log sales, for known items and stores.

    These coarse-grained means are available even for items or stores with no recent sales.
    """
    tables = TableCatalog(spark, data_dir)
    keys = (*ITEM_ATTRIBUTES, *STORE_ATTRIBUTES, "store_nbr", "onpromotion")
    features = HistoryFeatures(means=mean_encodings([key] for key in keys))
    panel = Panel.grid(tables.sales(schedule.modelling)).with_attributes(
        tables["products"], tables["stores"]
    )
    features_df = features.for_cells(
        panel.checkpointed(), TWO_WEEK_BLOCKS.span(schedule.as_of), schedule.as_of
    )
    return features_df.select(*CELL_KEY, "log_sales", *features.names)


def block_history_features(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute a mean encoding and seven lags using only the 22 days before each two-week block.

    Features are point-in-time correct as of the day before the block. Unavailable values are filled with 0.
    """
    blocks = LONG_HISTORY_BLOCKS
    as_of = schedule.as_of
    mean_encoding = MeanEncoding(PAIR_PROMOTION_KEYS, blocks)
    panel = Panel.grid(TableCatalog(spark, data_dir).sales(schedule.modelling))
    features_df = HistoryFeatures(SEVEN_LAGS, (mean_encoding,)).for_cells(
        panel, blocks.span(as_of), as_of
    )
    masked_lags = {
        lag_name(lag): when(
            blocks.in_history(as_of, col("block"), date_sub("date", lag)),
            col(lag_name(lag)),
        )
        for lag in SEVEN_LAGS
    }
    features_df = features_df.withColumn("block", blocks.number(as_of)).withColumns(
        masked_lags
    )
    mean_col = col(mean_encoding.name).alias("unit_sales_mean")
    return features_df.select(
        *CELL_KEY, "block", "log_sales", "onpromotion", mean_col, *masked_lags
    ).fillna(0.0)


def fold_validation_features(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build each fold's validation lags and mean encodings using only data up to its training cutoff."""
    features = HistoryFeatures(SEVEN_LAGS, TWO_WEEK_MEANS)
    panel = Panel.grid(
        TableCatalog(spark, data_dir).sales(schedule.modelling)
    ).checkpointed()
    features_by_fold = {
        fold.number: features.for_cells(
            panel, fold.validation, schedule.as_of, cutoff=fold.train.last
        )
        for fold in schedule.long_folds
    }
    return union_with_label(features_by_fold, "fold").select(
        "fold", *CELL_KEY, *features.names
    )


def mean_encode(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Mean-encode horizon rows by promotion status, store and item using the last 22 days of log sales."""
    tables = TableCatalog(spark, data_dir)
    features = HistoryFeatures(
        means=mean_encodings([["onpromotion"], ["store_nbr"]]) + TWO_WEEK_MEANS
    )
    features_df = features.for_future(
        tables["horizon"],
        _load_recent_panel(tables, schedule).checkpointed(),
        schedule.as_of,
    )
    return features_df.select("id", *features.names)


def horizon_features(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build all attributes, lags and recent mean encodings that the models use to score horizon rows."""
    tables = TableCatalog(spark, data_dir)
    dimension_dfs = tables["products"], tables["stores"]
    features = HistoryFeatures(SEVEN_LAGS, TWO_WEEK_MEANS + ONE_WEEK_MEANS)
    panel = _load_recent_panel(tables, schedule).with_attributes(*dimension_dfs)
    features_df = features.for_future(
        add_attributes(tables["horizon"], *dimension_dfs), panel, schedule.as_of
    )
    return features_df.select("id", "onpromotion", *ATTRIBUTES, *features.names)


def attribute_mean_table(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute mean log sales for each value of every item, store and promotion attribute."""
    tables = TableCatalog(spark, data_dir)
    panel = Panel.grid(tables.sales(schedule.modelling)).with_attributes(
        tables["products"], tables["stores"]
    )
    panel = replace(
        panel,
        series=panel.series.withColumn("perishable", col("perishable").cast("int")),
    )
    attributes = [*ITEM_ATTRIBUTES, *STORE_ATTRIBUTES, *PAIR_KEY, "onpromotion"]
    return means_by_attribute(panel, schedule.modelling, attributes)


def features_attribute_model(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build the attribute model's training and validation tables, densifying each period independently."""
    return SeparateGrids.load(
        TableCatalog(spark, data_dir), tree_models.ATTRIBUTE_MODEL, schedule
    ).examples()


def features_lag_model(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build the lag model's training table: seven categorical features, seven lags and a two-week mean."""
    return _build_training_table(
        TableCatalog(spark, data_dir), tree_models.LAG_MODEL, schedule
    )


def features_encoded_model(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build the mean-encoded model's training table: eleven categorical features, three lags and six means."""
    return _build_training_table(
        TableCatalog(spark, data_dir), tree_models.ENCODED_MODEL, schedule
    )


def features_ordinal_model(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build the all-numeric training table: eleven ordinal-encoded attributes, seven lags and three means."""
    return _build_training_table(
        TableCatalog(spark, data_dir), tree_models.ORDINAL_MODEL, schedule
    )


def _build_grid_features(
    tables: TableCatalog, features: HistoryFeatures, schedule: Schedule
) -> DataFrame:
    return features.for_cells(
        Panel.grid(tables.sales(schedule.modelling)), schedule.modelling, schedule.as_of
    )


def _compute_block_means(
    tables: TableCatalog, means: tuple[MeanEncoding, ...], schedule: Schedule
) -> DataFrame:
    features = HistoryFeatures(means=means)
    block_col = means[0].blocks.number(schedule.as_of).alias("block")
    return _build_grid_features(tables, features, schedule).select(
        *CELL_KEY, "log_sales", "onpromotion", block_col, *features.names
    )


def _load_recent_panel(tables: TableCatalog, schedule: Schedule) -> Panel:
    """Load a panel of all stores and items in the grid, limited to the horizon's lookback window."""
    return Panel.grid(
        tables.sales(schedule.modelling),
        Period.ending(schedule.as_of, TWO_WEEK_BLOCKS.scoring_days),
    )


def _build_training_table(
    tables: TableCatalog, model: TreeModel, schedule: Schedule
) -> DataFrame:
    return SharedGrid.load(tables, model, schedule).examples(
        span_of_folds(schedule.long_folds)
    )
