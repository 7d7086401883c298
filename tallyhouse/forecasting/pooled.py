"""A single MLlib gradient-boosted tree model trained on the pooled weekly data of all series.

Each series is scaled by its own mean, so that the model learns the same patterns from large and small series. The trees
match those of MLlib's ``GBTRegressor``, but :mod:`tallyhouse.forecasting.binned` fits them in far fewer, cheaper passes.
They can differ only where splits have equal gain and MLlib's choice depends on floating-point rounding.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.forecasting.binned import Node, fit_boosted_trees
from tallyhouse.forecasting.boosting import LEARNING_RATE, MIN_LEAF_ROWS, TREES
from tallyhouse.forecasting.features import feature_expressions, build_training_rows
from tallyhouse.forecasting.models import explode_predictions
from tallyhouse.forecasting.series import LAST_WEEK_START, array_sum, split_holdout
from tallyhouse.forecasting.tables import POOLED_FORECASTS
from tallyhouse.functions.columns import with_columns, with_columns_once, union_by_name
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.scratch import (
    materialize_measured,
    create_scratch_folder,
    scratch_scope,
)
from tallyhouse.sources.store import StoreState

TREE_DEPTH = 2
SEED = 42
MAX_BINS = 32
# Approximate sample size for the quantile bin edges, as in MLlib. The trees are still trained on all rows.
BINNING_SAMPLE_ROWS = 10_000
# Each tree can trigger a Spark job, so a task needs enough rows to justify being scheduled 200 times.
MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 1_000_000

_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def evaluate_and_forecast(
    series: DataFrame, horizon: int, store: StoreState
) -> DataFrame:
    """Forecast each series' holdout weeks with a model trained without them, and future weeks with one trained on all data.

    ``stage`` labels the rows as holdout or future. The second model is saved to the store; see :func:`load_model`.
    """
    spark = series.sparkSession
    series, metrics = materialize_measured(series, "series")
    if not metrics["rows"]:
        return create_local_df(spark, POOLED_FORECASTS.schema)
    holdout_df, full_df = (
        split_holdout(series, str(weeks), horizon) for weeks in (horizon, 0)
    )
    holdout_model, final_model = run_in_parallel(
        spark, lambda: fit(holdout_df), lambda: fit(full_df)
    )
    with store.publishing() as draft:
        draft.notes["pooled_model"] = (
            f"{draft.root.new_folder('models/pooled').name}/model"
        )
        final_model.save(draft.root.child(draft.notes["pooled_model"]))
    forecasts_df = union_by_name(
        with_columns(predict(holdout_model, holdout_df, horizon), stage="'holdout'"),
        with_columns(predict(final_model, full_df, horizon), stage="'future'"),
    )
    return with_columns(
        explode_predictions(forecasts_df), week_start="target_date"
    ).select(*POOLED_FORECASTS.columns)


def load_model(store: StoreState) -> GBTRegressionModel:
    """Load the pooled model most recently saved to the store."""
    return GBTRegressionModel.load(store.root.child(store.notes["pooled_model"]))


def fit(series: DataFrame) -> GBTRegressionModel:
    """Fit the pooled model to series keyed by ``series_id``. At least one series must be longer than a year."""
    total_weeks = series.selectExpr("sum(size(history))").first()[0]
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(total_weeks // MIN_ROWS_PER_TASK, parallelism),
        total_weeks // MAX_ROWS_PER_TASK,
        1,
    )
    # Sampling for bin edges depends on row position, so fixed partitioning and ordering make the model reproducible.
    partitioned_df = series.select("series_id", "first_week", "history").repartition(
        num_partitions, "series_id"
    )
    training_df = build_training_rows(
        _scale_history(partitioned_df.sortWithinPartitions("series_id"))
    )
    training_df = training_df.select("target", *feature_expressions("week_number"))
    edges = _compute_bin_edges(training_df.drop("target"))
    # The first tree fits the target; the rest fit the negative gradient of the squared error, which is twice the residual.
    weights = [1.0, *[2 * LEARNING_RATE] * (TREES - 1)]
    return _to_mllib_model(
        series.sparkSession,
        fit_boosted_trees(training_df, edges, weights, MIN_LEAF_ROWS),
        weights,
        edges,
    )


def predict(model: GBTRegressionModel, series: DataFrame, horizon: int) -> DataFrame:
    """Add ``origin_date`` and the ``predicted`` array, forecasting recursively with each step clipped at zero."""
    df = _scale_history(with_columns(series, origin_date=LAST_WEEK_START))
    next_week_features = _assemble_features(
        *feature_expressions("(size(history) + 1)").values()
    )
    for _ in range(horizon):
        scored_df = model.transform(df.select("*", next_week_features))
        extended_df = with_columns_once(
            scored_df, longer="array_append(history, greatest(prediction, 0d))"
        )
        df = extended_df.drop("features", "prediction", "history").withColumnRenamed(
            "longer", "history"
        )
    forecast_expr = (
        f"transform(slice(history, -{horizon}, {horizon}), value -> value * level)"
    )
    return with_columns(df, predicted=forecast_expr).drop("history", "level")


def _compute_bin_edges(features_df: DataFrame) -> list[np.ndarray]:
    """Compute each column's bin edges from the rows that MLlib would sample with the same seed."""
    spark = features_df.sparkSession
    row_count = features_df.count()
    if row_count > BINNING_SAMPLE_ROWS:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
        sample_rdd = features_df._jdf.javaRDD().sample(
            False, BINNING_SAMPLE_ROWS / row_count, seed
        )
        features_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, features_df._jdf.schema()),
            spark,
        )
    return [
        _compute_quantile_edges(column, min(row_count, BINNING_SAMPLE_ROWS))
        for column in np.array(features_df.collect(), float).T
    ]


def _compute_quantile_edges(sample: np.ndarray, expected_size: int) -> np.ndarray:
    """Return midpoint edges for roughly equal-frequency bins. A sample below ``expected_size`` is padded with zeros."""
    value_counts = dict(
        zip(*np.unique(sample[sample != 0], return_counts=True), strict=True)
    )
    if (zero_count := expected_size - np.count_nonzero(sample)) > 0:
        value_counts[0.0] = zero_count
    values, counts = np.array(sorted(value_counts.items())).T
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = counts.cumsum()
    edges = []
    if len(values) <= MAX_BINS:
        return midpoints
    for edge, current_count, next_count in zip(
        midpoints, cumulative_counts[:-1], cumulative_counts[1:], strict=True
    ):
        target_count = (len(edges) + 1) * expected_size / MAX_BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(edge)
    return np.array(edges)


@scratch_scope()
def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Node],
    weights: Sequence[float],
    edges: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Write the trees in MLlib's saved-model format and load them back. Node variances are unknown and set to zero."""

    def build_metadata(model_type: str, **extra_fields: int) -> str:
        params = {
            "impurity": "variance",
            "maxDepth": TREE_DEPTH,
            "minInstancesPerNode": MIN_LEAF_ROWS,
            "seed": SEED,
        }
        if model_type == "GBT":
            params |= {"maxIter": len(trees), "stepSize": LEARNING_RATE}
        identifiers = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "uid": f"pooled_{model_type}",
        }
        metadata = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(identifiers | metadata | extra_fields)

    model_dir = create_scratch_folder(spark, "trees")
    model_metadata = [
        (build_metadata("GBT", numFeatures=len(edges), numTrees=len(trees)),)
    ]
    trees_metadata = [
        (tree_id, build_metadata("DecisionTree"), weight)
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, edges)
    ]
    for name, file_format, rows, schema in (
        ("metadata", "text", model_metadata, "value string"),
        (
            "treesMetadata",
            "parquet",
            trees_metadata,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", nodes, _SAVED_NODE_SCHEMA),
    ):
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.save(f"{model_dir}/{name}", file_format)
    return GBTRegressionModel.load(model_dir)


def _serialize_nodes(
    node: Node, edges: Sequence[np.ndarray], node_id: int = 0
) -> Iterator[tuple]:
    """Yield a node and its descendants as ``nodeData`` tuples, with IDs assigned in pre-order."""
    child_ids, descendants = [-1, -1], []
    for side, child in enumerate(node.children):
        child_ids[side] = node_id + 1 + len(descendants)
        descendants += _serialize_nodes(child, edges, child_ids[side])
    split = (
        node.feature,
        [float(edges[node.feature][node.bin])] if descendants else [],
        -1,
    )
    impurity_stats = [node.rows * node.mean**power for power in range(3)]
    yield node_id, node.mean, 0.0, impurity_stats, node.rows, node.gain, *child_ids, split
    yield from descendants


def _scale_history(series: DataFrame) -> DataFrame:
    with_level_df = with_columns_once(
        series, level=f"{array_sum('history')} / size(history)"
    )
    scaled_df = with_columns_once(
        with_level_df,
        scaled="transform(history, value -> IF(level > 0, value / level, 0d))",
    )
    return scaled_df.drop("history").withColumnRenamed("scaled", "history")


def _assemble_features(*expressions: str) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(expressions)})")).alias("features")
