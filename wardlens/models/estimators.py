"""Feature preprocessing as a ``pyspark.ml`` pipeline stage, for use with any MLlib estimator or tuner."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from wardlens.operators.preparation import FeatureRule, Preprocessor, require_features


class FeaturePreparer(
    Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a :class:`Preprocessor` on ``inputCols``. Inside a ``CrossValidator`` it is refitted for each fold."""

    def __init__(
        self, *, inputCols: list[str] | None = None, outputCol: str = "features"
    ):
        super().__init__()
        self._set(inputCols=inputCols, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        rules = require_features(
            [
                asdict(rule)
                for rule in Preprocessor.fit(dataset, self.getInputCols()).rules
            ]
        )
        return FeaturePreparerModel(
            rules=json.dumps(rules), outputCol=self.getOutputCol()
        )


class FeaturePreparerModel(
    Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the clipped, imputed and scaled features as a single vector column."""

    rules = Param(
        Params._dummy(), "rules", "the learned rules, as JSON", TypeConverters.toString
    )

    def __init__(self, *, rules: str = "[]", outputCol: str = "features"):
        super().__init__()
        self._set(rules=rules, outputCol=outputCol)

    @property
    def preparation(self) -> Preprocessor:
        """The fitted :class:`Preprocessor`."""
        return Preprocessor(
            tuple(
                FeatureRule(**rule)
                for rule in json.loads(self.getOrDefault(self.rules))
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(self.preparation.vector(dataset))
        )
