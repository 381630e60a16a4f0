"""A common interface to fit, cross-validate, score, save, load and explain the three classifier types.

Training rows have a 0/1 ``label`` and a preprocessed ``features`` array.
"""

from __future__ import annotations

import itertools
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, materialize
from wardlens.errors import UnusableData
from wardlens.functions.values import SEED, recode, sigmoid, uniform
from wardlens.functions.vectors import dot, from_matrix, to_matrix
from wardlens.models import trees
from wardlens.models.folds import Folds
from wardlens.models.linear import LinearModel
from wardlens.models.logistic import Problem, Solution, fit_logistic
from wardlens.operators.relational import union_by_name, array_to_columns
from wardlens.operators.sampling import ClassCounts, balanced_weights, class_counts
from wardlens.sources.files import Location

Settings = Mapping[str, Any]
CrossValidator = Callable[[Sequence[Settings]], DataFrame]

_RANKING_TOLERANCE = 1e-5


class Learner(ABC):
    """Base class for classification algorithms.

    Attributes:
        name: The model name used in reports and directory names.
        inclusive: Whether a probability of exactly 0.5 is classified as positive.
        shares_scans: Whether cross-validating candidates in a batch is cheaper than one at a time.
        max_concurrent_fits: The default number of models a hyperparameter search holds in memory at once.
    """

    name: ClassVar[str]
    inclusive: ClassVar[bool]
    shares_scans: ClassVar[bool] = False
    max_concurrent_fits: ClassVar[int] = 125

    @abstractmethod
    def fit(self, df: DataFrame, params: Settings) -> Any:
        """Fit a single classifier."""

    @abstractmethod
    def cross_validator(self, folds: Folds) -> CrossValidator:
        """Return a function mapping candidates to ``candidate`` (index), ``fold``, ``label`` and held-out ``score``."""

    @abstractmethod
    def score(self, classifier: Any, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``model_output``, the prediction in the same units as the Shapley values."""

    @abstractmethod
    def save(self, spark: SparkSession, classifier: Any, path: str) -> None:
        """Save a classifier to a new path."""

    @abstractmethod
    def load(self, spark: SparkSession, path: str) -> Any:
        """Load a saved classifier."""

    @abstractmethod
    def explain(
        self,
        path: str,
        df: DataFrame,
        features: Sequence[str],
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Return ``keep_cols``, ``feature``, ``z``, ``phi`` and ``base_value`` for the classifier saved at ``path``."""

    def cost(self, params: Settings) -> float:
        """Estimate the cost of one fit relative to other hyperparameter settings for this learner."""
        return 1.0

    def families(self, candidates: Sequence[Settings]) -> list[list[int]]:
        """Group candidate indices so that fitting any member of a group also yields the models for later members."""
        return [[index] for index in range(len(candidates))]


@dataclass
class LogisticLearner(Learner):
    """Class-balanced logistic regression with hyperparameters ``c`` and ``penalty``."""

    name = "logistic"
    inclusive = False
    shares_scans = True

    def fit(self, df: DataFrame, params: Settings) -> Solution:
        return fit_logistic(df, [Problem(**params)])[0]

    def cross_validator(self, folds: Folds) -> CrossValidator:
        return partial(self._held_out_scores, folds)

    def _held_out_scores(
        self, folds: Folds, candidates: Sequence[Settings]
    ) -> DataFrame:
        fold_ids = range(folds.count)
        problems = [
            Problem(**params, subset=fold) for fold in fold_ids for params in candidates
        ]
        solutions = fit_logistic(
            folds.rows,
            problems,
            list(map(folds.is_fitted, fold_ids)),
            _RANKING_TOLERANCE,
        )
        weights = np.array(
            [(*solution.coefficients, solution.intercept) for solution in solutions]
        )
        weights = weights.reshape(folds.count, len(candidates), -1)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = to_matrix(batch["features"])
                row_folds = batch["fold"].to_numpy()
                log_odds = np.empty((len(x), len(candidates)))
                for fold, fold_weights in enumerate(weights):
                    # Unlike matmul, einsum sums in the same order for every row, so identical rows get identical scores.
                    log_odds[row_folds == fold] = (
                        np.einsum(
                            "rf,cf->rc", x[row_folds == fold], fold_weights[:, :-1]
                        )
                        + fold_weights[:, -1]
                    )
                yield batch.select(["fold", "label"]).append_column(
                    "scores", from_matrix(log_odds)
                )

        scored_df = folds.held_out().mapInArrow(
            score_batches, "fold int, label int, scores array<double>"
        )
        return materialize(scored_df).select(
            "fold", "label", F.posexplode("scores").alias("candidate", "score")
        )

    def score(self, classifier: Solution, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn("model_output", self._log_odds(classifier))
        return scored_df.withColumn("probability", sigmoid(F.col("model_output")))

    def save(self, spark: SparkSession, classifier: Solution, path: str) -> None:
        Location(spark, path).write_text(classifier.to_json())

    def load(self, spark: SparkSession, path: str) -> Solution:
        return Solution.from_json(Location(spark, path).read_text())

    def explain(
        self,
        path: str,
        df: DataFrame,
        features: Sequence[str],
        keep_cols: Sequence[str],
    ) -> DataFrame:
        model = self.named(self.load(df.sparkSession, path), features)
        return model.shapley_values(
            array_to_columns(df, "features", features, keep_cols), keep_cols
        ).drop("value")

    @staticmethod
    def named(classifier: Solution, features: Sequence[str]) -> LinearModel:
        """Convert the classifier to a :class:`LinearModel` with named features."""
        return LinearModel.unscaled(
            features, classifier.coefficients, classifier.intercept
        )

    @staticmethod
    def _log_odds(classifier: Solution) -> Column:
        return dot(F.col("features"), classifier.coefficients) + classifier.intercept


@dataclass
class TreeLearner(Learner):
    """An MLlib tree ensemble. Hyperparameters are passed to the estimator, which rejects unknown ones.

    Attributes:
        max_fit_rows: If set, each fit trains on a deterministic sample of roughly this many labelled rows.
            All rows are still scored.
        size_setting: The hyperparameter that controls the number of trees.
    """

    max_fit_rows: int | None = None

    inclusive = True
    estimator: ClassVar[type]
    model: ClassVar[type]
    size_setting: ClassVar[str]
    defaults: ClassVar[Settings] = {"seed": SEED}

    def fit(self, df: DataFrame, params: Settings) -> Any:
        return self.fit_instances(self.instances(df), params)

    def instances(self, df: DataFrame) -> DataFrame:
        """Build the MLlib training set of labels, feature vectors and sample weights."""
        counts = class_counts(df, "label")
        if set(counts) != {0, 1}:
            raise UnusableData(
                f"The {self.name} model needs the classes 0 and 1, but got the counts {counts}."
            )
        if (
            self.max_fit_rows
            and (sample_fraction := self.max_fit_rows / sum(counts.values())) < 1
        ):
            df = df.filter(uniform(df.columns, "fit") < sample_fraction)
        # Marking the label as binary saves MLlib a scan to infer the number of classes.
        label = (
            F.col("label")
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "binary"}})
        )
        return df.select(
            label,
            array_to_vector("features").alias("_vector"),
            self._weights(counts).alias("weight"),
        )

    def fit_instances(self, instances: DataFrame, params: Settings) -> Any:
        """Fit a single classifier on the output of :meth:`instances`."""
        return self.estimator(
            featuresCol="_vector", weightCol="weight", **{**self.defaults, **params}
        ).fit(instances)

    def cross_validator(self, folds: Folds) -> CrossValidator:
        def prepare_fold(fold: int) -> DataFrame:
            return materialize(self.instances(folds.fitted(fold)))

        spark = folds.rows.sparkSession
        train_dfs = run_concurrently(
            spark, [partial(prepare_fold, fold) for fold in range(folds.count)]
        )

        def score_candidate(candidate: int, classifier: Any, fold: int) -> DataFrame:
            scored_df = self.score(classifier, folds.held_out(fold))
            # Materialize the scores so the fitted trees can be released from memory.
            return materialize(
                scored_df.selectExpr(
                    "fold",
                    "label",
                    f"{candidate} as candidate",
                    "model_output as score",
                )
            )

        def cross_validate(candidates: Sequence[Settings]) -> DataFrame:
            def fit_and_score(family: Sequence[int], fold: int) -> DataFrame:
                classifiers = self._fit_family(
                    train_dfs[fold], [candidates[index] for index in family]
                )
                return union_by_name(
                    score_candidate(index, classifier, fold)
                    for index, classifier in zip(family, classifiers)
                )

            fit_args = itertools.product(self.families(candidates), range(folds.count))
            return union_by_name(
                run_concurrently(
                    spark, [partial(fit_and_score, *args) for args in fit_args]
                )
            )

        return cross_validate

    def score(self, classifier: Any, df: DataFrame) -> DataFrame:
        scored_df = classifier.transform(
            df.withColumn("_vector", array_to_vector("features"))
        )
        probability, margin = (
            vector_to_array(F.col(name))[1] for name in ("probability", "rawPrediction")
        )
        output = self._output(probability, margin)
        return scored_df.select(
            *df.columns, output.alias("model_output"), probability.alias("probability")
        )

    def save(self, spark: SparkSession, classifier: Any, path: str) -> None:
        classifier.write().session(spark).save(path)

    def load(self, spark: SparkSession, path: str) -> Any:
        return self.model.read().session(spark).load(path)

    def explain(
        self,
        path: str,
        df: DataFrame,
        features: Sequence[str],
        keep_cols: Sequence[str],
    ) -> DataFrame:
        trees_df = materialize(
            trees.read_mllib_trees(df.sparkSession, path, self.name, features)
        )
        shapley_df = trees.TreeEnsembles(trees_df, features).shapley_values(
            array_to_columns(df, "features", features, keep_cols), keep_cols
        )
        return shapley_df.drop("model").withColumnRenamed("value", "z")

    def _fit_family(
        self, instances: DataFrame, family: Sequence[Settings]
    ) -> list[Any]:
        """Return a fitted classifier for each candidate in one group from :meth:`families`."""
        return [self.fit_instances(instances, params) for params in family]

    @abstractmethod
    def _weights(self, counts: ClassCounts) -> Column:
        """Return the sample weight expression for the given class counts."""

    @abstractmethod
    def _output(self, probability: Column, margin: Column) -> Column:
        """Return the prediction in the same units as the leaf values."""


@dataclass
class ForestLearner(TreeLearner):
    """A random forest with balanced class weights.

    Deep trees grow with the training set and MLlib keeps the whole forest in one process, so both the rows per
    fit and the number of concurrent fits are capped by default.
    """

    max_fit_rows: int | None = 100_000

    name, size_setting, max_concurrent_fits = trees.FOREST, "numTrees", 10
    estimator, model = RandomForestClassifier, RandomForestClassificationModel
    # Without cached node IDs, every task at every level receives the whole forest and traverses it from the roots.
    defaults = {"seed": SEED, "cacheNodeIds": True}

    def cost(self, params: Settings) -> float:
        feature_factor = 4 if params.get("featureSubsetStrategy") == "all" else 1
        return params["numTrees"] * params["maxDepth"] * feature_factor

    def _weights(self, counts: ClassCounts) -> Column:
        return recode("label", balanced_weights(counts))

    def _output(self, probability: Column, margin: Column) -> Column:
        return probability


class BoostedLearner(TreeLearner):
    """Unweighted gradient-boosted trees with log loss.

    A boosting round does not depend on later rounds, so candidates that differ only in ``maxIter`` share one fit.
    """

    name, size_setting = trees.BOOSTED, "maxIter"
    estimator, model = GBTClassifier, GBTClassificationModel

    def cost(self, params: Settings) -> float:
        return params["maxIter"] * params["maxDepth"]

    def families(self, candidates: Sequence[Settings]) -> list[list[int]]:
        group_keys = [{**params, "maxIter": None} for params in candidates]
        families: dict[int, list[int]] = {}
        for index in sorted(
            range(len(candidates)), key=lambda index: -candidates[index]["maxIter"]
        ):
            families.setdefault(group_keys.index(group_keys[index]), []).append(index)
        return sorted(families.values())

    def _fit_family(
        self, instances: DataFrame, family: Sequence[Settings]
    ) -> list[Any]:
        spark = instances.sparkSession
        full_model = self.fit_instances(instances, family[0])
        return [
            full_model,
            *(
                self._first_rounds(spark, full_model, params["maxIter"])
                for params in family[1:]
            ),
        ]

    def _first_rounds(
        self, spark: SparkSession, classifier: Any, num_rounds: int
    ) -> Any:
        """Truncate the model to ``num_rounds`` rounds. Only MLlib's JVM API can build a model from existing trees."""
        java_model = classifier._java_obj
        java_class = (
            spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        truncated_model = java_class(
            java_model.uid(),
            java_model.trees()[:num_rounds],
            java_model.treeWeights()[:num_rounds],
        )
        return self.model(truncated_model).setFeaturesCol(classifier.getFeaturesCol())

    def _weights(self, counts: ClassCounts) -> Column:
        return F.lit(1.0)

    def _output(self, probability: Column, margin: Column) -> Column:
        return 2 * margin


LOGISTIC = LogisticLearner()
FOREST = ForestLearner()
BOOSTED = BoostedLearner()
LEARNERS: Mapping[str, Learner] = {
    learner.name: learner for learner in (LOGISTIC, FOREST, BOOSTED)
}
