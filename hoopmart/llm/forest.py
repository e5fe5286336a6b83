"""A random forest trained with Spark ML and compiled to a single SQL expression.

The expression can score array elements within a row, so inference needs neither a shuffle nor a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from hoopmart.functions.text import literal

# Either a leaf (fraction of positive examples) or a split (feature index, threshold, <= subtree, > subtree).
Tree = float | tuple[int, float, "Tree", "Tree"]

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        n_trees: int,
        max_depth: int,
        seed: int = 0,
    ) -> Forest:
        """Fit to numeric feature columns and a ``label`` of 0 or 1.

        With binary labels, regression trees choose the same splits as Gini trees, and leaves hold class probabilities.
        """
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        estimator = RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        return cls.of(estimator.fit(assembled))

    @classmethod
    def of(cls, model: RandomForestRegressionModel) -> Forest:
        lines = iter(model.toDebugString.splitlines())
        return cls(
            tuple(
                _parse_tree(lines) for line in lines if line.strip().startswith("Tree ")
            )
        )

    def probability(self, features: str) -> str:
        """Return a SQL expression for the mean tree prediction on a feature array.

        ``features`` is evaluated at every split, so pass a column or variable name rather than a computed expression.
        """
        return f"(({' + '.join(_tree_to_sql(tree, features) for tree in self.trees)}) / {len(self.trees)})"


def _parse_tree(lines: Iterator[str]) -> Tree:
    line = next(lines).strip()
    if not (split := _SPLIT_PATTERN.fullmatch(line)):
        return float(line.removeprefix("Predict: "))
    left = _parse_tree(lines)
    next(lines)
    return int(split[1]), float(split[2]), left, _parse_tree(lines)


def _tree_to_sql(tree: Tree, features: str) -> str:
    if isinstance(tree, float):
        return literal(tree)
    feature_idx, threshold, left, right = tree
    return f"IF({features}[{feature_idx}] <= {literal(threshold)}, {_tree_to_sql(left, features)}, {_tree_to_sql(right, features)})"
