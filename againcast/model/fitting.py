"""Fits random forests and exports them as tree tables."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from againcast.model.forest import Forest
from againcast.model.inputs import class_counts, impute_features, get_key_columns
from againcast.model.levels import TreeEnsemble, grow_trees
from againcast.model.splits import SEED
from againcast.operators.encoding import (
    build_string_encodings,
    string_columns,
    encode_strings,
)
from againcast.schemas import LABEL, MODEL_TREES
from againcast.sources.scratch import scratch_path, stage

# Every task sends statistics for every active node, so the task count only grows as sqrt(rows / this value).
_ROWS_PER_TASK_SQUARED = 500

# pyspark.ml processes rows one at a time, once per tree and level. Larger tables are trained with
# ``levels``, which uses the same algorithm and settings but different random draws.
MAX_ROWS_ONE_BY_ONE = 100_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Training settings. The same rows and settings produce the same forest in any session.

    Bootstrap sampling depends on the number of ``partitions``, so it is saved with the model; by default
    it is derived from the row count. Jobs that fit multiple forests run ``concurrent_fits`` at a time,
    each with its own preprocessed copy of the data.
    """

    trees: int = 100
    max_depth: int = 10
    min_rows_per_leaf: int = 2
    seed: int = SEED
    partitions: int | None = None
    concurrent_fits: int = 5


@dataclass(frozen=True, eq=False)
class FittedForest:
    spark: SparkSession
    model: RandomForestClassificationModel | TreeEnsemble
    feature_names: Sequence[str]
    settings: ForestSettings
    class_counts: dict[int, int]
    codes: DataFrame | None = None

    @cached_property
    def trees(self) -> DataFrame:
        """Return one row per tree. Spark ML models are reconstructed from their saved node table."""
        if isinstance(self.model, TreeEnsemble):
            schema = StructType.fromDDL(f"tree_id bigint, nodes {MODEL_TREES['nodes']}")
            table = pa.Table.from_pylist(self.model.records(), to_arrow_schema(schema))
            return stage(self.spark.createDataFrame(table, schema))
        path = scratch_path(self.spark, "forest")
        self.model.save(path)
        node_expr = """IF(leftChild < 0,
            struct(NULL AS feature_name, NULL AS threshold, NULL AS left_child, NULL AS right_child,
                coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5D)
                    AS positive_share),
            struct(names[split.featureIndex] AS feature_name,
                split.leftCategoriesOrThreshold[0] AS threshold,
                leftChild AS left_child, rightChild AS right_child, NULL AS positive_share))"""
        return (
            self.spark.read.parquet(f"{path}/data")
            .select(
                "treeID", "nodeData.*", F.lit(list(self.feature_names)).alias("names")
            )
            .groupBy(F.expr("bigint(treeID) AS tree_id"))
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct(id, {node_expr} AS node))).node AS nodes"
                )
            )
        )

    @cached_property
    def forest(self) -> Forest:
        if isinstance(self.model, TreeEnsemble):
            return Forest.collect(
                self.trees, uuid4().hex, self.model.node_count(), self.codes
            )
        return Forest.collect(
            self.trees, self.model.uid, self.model.totalNumNodes, self.codes
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's normalised Gini importance, in descending order."""
        is_tree_ensemble = isinstance(self.model, TreeEnsemble)
        importances = (
            self.model.importances()
            if is_tree_ensemble
            else self.model.featureImportances.toArray()
        ).tolist()
        return sorted(
            zip(self.feature_names, importances), key=lambda item: (-item[1], item[0])
        )


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> FittedForest:
    """Fit a random forest on labelled examples, using inverse-frequency class weights.

    String features are ordinal-encoded in sorted order, and the encodings are stored with the model.
    """
    spark = examples.sparkSession
    counts = class_counts(examples)
    row_count = sum(counts.values())
    if not row_count:
        raise ValueError("There are no labelled examples to train on")
    weights = [
        row_count / (len(counts) * counts.get(label, row_count)) for label in (0, 1)
    ]
    if settings.partitions is None:
        settings = replace(
            settings,
            partitions=math.ceil(math.sqrt(row_count / _ROWS_PER_TASK_SQUARED)),
        )
    encodings_df = None
    if string_features := string_columns(
        examples.select(*[name for name in features if name in examples.columns])
    ):
        encodings_df = stage(build_string_encodings(examples.select(*string_features)))
        examples = encode_strings(examples, encodings_df, string_features)
    key_columns = get_key_columns(examples)
    if row_count > MAX_ROWS_ONE_BY_ONE:
        ensemble = grow_trees(
            impute_features(examples, features),
            key_columns,
            features,
            row_count=row_count,
            weights=weights,
            trees=settings.trees,
            max_depth=settings.max_depth,
            min_rows_per_leaf=settings.min_rows_per_leaf,
            seed=settings.seed,
            partitions=settings.partitions,
        )
        return FittedForest(
            spark, ensemble, list(features), settings, counts, encodings_df
        )
    # Bootstrap sampling depends on row order. Repartition and sort so reruns and task retries are deterministic.
    partitioned_df = impute_features(examples, features).repartition(
        settings.partitions, *key_columns
    )
    sorted_df = partitioned_df.sortWithinPartitions(*key_columns, LABEL, *features)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="_inputs"
    ).transform(sorted_df)
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        seed=settings.seed,
        weightCol="weight",
        cacheNodeIds=True,
    )
    model = classifier.fit(
        assembled_df.select(
            F.col("_inputs").alias("features"),
            F.col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
            F.lit(weights)[F.col(LABEL)].alias("weight"),
        )
    )
    return FittedForest(spark, model, list(features), settings, counts, encodings_df)


def fit_concurrently(
    spark: SparkSession, settings: ForestSettings, *fits: Callable[[], Any]
) -> list[Any]:
    """Run independent fits as concurrent Spark jobs; a single fit leaves the cluster idle between levels."""
    with ThreadPoolExecutor(settings.concurrent_fits) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(fit))
            for fit in fits
        ]
        return [future.result() for future in futures]
