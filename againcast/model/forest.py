"""In-memory representation of a saved random forest, used for batch scoring.

Forests are stored as a table with one tree per row (``MODEL_TREES``), regardless of the training backend.
An equivalent SQL expression would have tens of thousands of branches, so the trees are broadcast as
arrays and traversed level by level for each Arrow batch.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.scores import finite_or_zero
from againcast.jobs import log
from againcast.model.descent import (
    BITMAP_LEVELS,
    compute_paths,
    picked,
    build_split_bitmaps,
    flatten_upper_levels,
)
from againcast.operators.encoding import string_columns, encode_strings

# Maximum number of nodes in a forest that is collected and broadcast (about 200 MB).
MAX_NODES = 5_000_000

# Maximum number of distinct splits, across all trees, in the upper levels traversed with bitmaps.
MAX_BITMAPS = 2_000


@dataclass(frozen=True, eq=False)
class Forest:
    """The nodes of all trees as flat arrays. A leaf is its own child, so extra traversal steps are no-ops.

    ``codes`` is the encoding table for features that were strings at training time, if any.
    """

    version: str
    feature_names: tuple[str, ...]
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    codes: DataFrame | None = None

    @classmethod
    def collect(
        cls,
        trees: DataFrame,
        version: str,
        node_count: int,
        codes: DataFrame | None = None,
    ) -> "Forest":
        """Collect a model's trees to the driver; ``node_count`` is their total number of nodes."""
        if node_count > MAX_NODES:
            raise ValueError(
                f"Model {version} has {node_count} nodes; at most {MAX_NODES} fit"
            )
        node_lists = (
            trees.select("tree_id", "nodes").toArrow().sort_by("tree_id")["nodes"]
        )
        tree_sizes = pc.list_value_length(node_lists).to_numpy()
        nodes = pc.list_flatten(node_lists).combine_chunks()
        roots = np.cumsum(tree_sizes) - tree_sizes
        split_features = nodes.field("feature_name").dictionary_encode()
        is_leaf = split_features.is_null().to_numpy(zero_copy_only=False)

        def get_field_values(field: str) -> np.ndarray:
            return nodes.field(field).fill_null(0).to_numpy()

        def get_child_indices(field: str) -> np.ndarray:
            return np.where(
                is_leaf,
                np.arange(len(nodes)),
                np.repeat(roots, tree_sizes) + get_field_values(field),
            )

        return cls(
            version,
            feature_names=tuple(split_features.dictionary.to_pylist()),
            roots=roots,
            features=split_features.indices.fill_null(0).to_numpy().astype(np.intp),
            thresholds=get_field_values("threshold"),
            children=np.column_stack(
                [get_child_indices("left_child"), get_child_indices("right_child")]
            ),
            shares=get_field_values("positive_share"),
            codes=codes,
        )

    def absent_inputs(
        self, available_features: Iterable[str], source: str
    ) -> list[str]:
        """Return the model features missing from the source, logging a warning if there are any."""
        if missing := sorted(set(self.feature_names) - set(available_features)):
            log.warning(
                "%s lacks the model's features %s; they count as 0 for model %s",
                source,
                missing,
                self.version,
            )
        return missing

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` and ``model_version`` columns."""
        return self.with_probability(rows).withColumn(
            "model_version", F.lit(self.version)
        )

    def with_probability(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Add the probability of label 1. Missing or invalid features and unseen strings are treated as 0."""
        string_features = [
            column for column in string_columns(rows) if column in self.feature_names
        ]
        if self.codes is None or not string_features:
            return rows.withColumn(name, self._probability(rows))
        encoded_df = encode_strings(
            rows.withColumn("_texts", F.struct(*string_features)),
            self.codes,
            string_features,
        )
        original_columns = {
            column: F.col("_texts")[column] for column in string_features
        }
        return encoded_df.withColumns(
            {name: self._probability(encoded_df)} | original_columns
        ).drop("_texts")

    def _probability(self, rows: DataFrame) -> Column:
        broadcast_model = self._shared
        n_features = len(self.feature_names)

        @F.arrow_udf("double")
        def predict_probability(inputs: pa.Array) -> pa.Array:
            (
                splits,
                split_indices,
                end_nodes,
                lower_levels,
                features,
                thresholds,
                children,
                leaf_probabilities,
            ) = broadcast_model.value
            row_count = len(inputs)
            columns = (
                inputs.flatten().to_numpy().reshape(row_count, n_features).T.copy()
            )
            split_bitmaps = build_split_bitmaps(columns, splits)
            row_indices = np.arange(row_count)
            probability_sum = np.zeros(row_count)
            feature_offsets = features * row_count
            for tree_split_indices, tree_end_nodes in zip(split_indices, end_nodes):
                nodes = picked(
                    tree_end_nodes,
                    compute_paths(split_bitmaps, tree_split_indices, row_count),
                )
                for _ in range(lower_levels):
                    goes_right = picked(
                        columns, picked(feature_offsets, nodes) + row_indices
                    ) > picked(thresholds, nodes)
                    nodes = picked(children, 2 * nodes + goes_right)
                probability_sum += picked(leaf_probabilities, nodes)
            return pa.array(probability_sum / len(end_nodes))

        available_columns = set(rows.columns)
        inputs = [
            finite_or_zero(name) if name in available_columns else F.lit(0.0)
            for name in self.feature_names
        ]
        return predict_probability(F.array(*inputs).cast("array<double>"))

    @cached_property
    def _depth(self) -> int:
        depth, frontier = 0, self.roots
        while len(internal_nodes := frontier[self.children[frontier, 0] != frontier]):
            depth = depth + 1
            frontier = np.unique(self.children[internal_nodes])
            if depth > len(self.children):
                raise ValueError(f"A tree of model {self.version} has a cycle")
        return depth

    def _upper_levels(
        self,
    ) -> tuple[list[tuple[int, float]], np.ndarray, np.ndarray, int]:
        """Return the distinct upper-level splits, per-tree split indices and end nodes, and remaining depth."""
        for n_levels in reversed(range(min(self._depth, BITMAP_LEVELS) + 1)):
            upper_nodes, end_nodes = flatten_upper_levels(
                self.roots, self.children, n_levels
            )
            splits = zip(
                self.features[upper_nodes].ravel().tolist(),
                self.thresholds[upper_nodes].ravel().tolist(),
            )
            index_by_split = {}
            split_indices = np.array(
                [
                    index_by_split.setdefault(split, len(index_by_split))
                    for split in splits
                ],
                np.intp,
            )
            if len(index_by_split) <= MAX_BITMAPS:
                break
        return (
            list(index_by_split),
            split_indices.reshape(upper_nodes.shape),
            end_nodes,
            self._depth - n_levels,
        )

    @cached_property
    def _shared(self) -> Broadcast:
        arrays = (
            *self._upper_levels(),
            self.features,
            self.thresholds,
            self.children.ravel(),
            self.shares,
        )
        return SparkSession.active().sparkContext.broadcast(arrays)
