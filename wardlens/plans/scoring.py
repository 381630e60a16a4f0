"""Batch scoring of mortality risk for every ICU stay, using unlabelled records and pretrained models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import materialize
from wardlens.functions.vectors import assemble_vector
from wardlens.models.learners import LOGISTIC
from wardlens.models.linear import LinearModel
from wardlens.models.trees import TreeEnsembles
from wardlens.operators.relational import join_many_to_many, union_by_name
from wardlens.plans.description import to_nine_decimals
from wardlens.plans.features import (
    assemble_features,
    chart_block,
    demographic_block,
    history_block,
    lab_block,
)
from wardlens.plans.study import CORRECTED, PATIENT, STAY, STAY_KEYS
from wardlens.sources.schemas import REGISTRY_FEATURES
from wardlens.sources.stages import Run, Stage
from wardlens.sources.tables import SourceTables

log = logging.getLogger(__name__)

RISKS = "risks"


def registry_features(sources: SourceTables) -> DataFrame:
    """Build the registry's features, in its units, for all stays with an ``intime``, including open and repeat stays."""
    stays = sources.icustays.select(*STAY_KEYS, "intime").dropna(subset="intime")
    blocks = [
        build_block(stays, sources, CORRECTED)
        for build_block in (demographic_block, chart_block, lab_block)
    ]
    feature_matrix = assemble_features(
        stays, [*blocks, history_block(stays, sources, CORRECTED, join_many_to_many)]
    )
    with_fahrenheit = feature_matrix.withColumn(
        "temperature_mean", F.col("temperature_mean") * 9 / 5 + 32
    )
    return to_nine_decimals(with_fahrenheit.select(STAY, PATIENT, *REGISTRY_FEATURES))


def risk_scoring_job(
    sources: SourceTables,
    linear_model: LinearModel,
    tree_models: TreeEnsembles,
    out_dir: str,
) -> Run:
    """Write each stay's ``probability`` per ``model`` to the ``risks`` table, with its missing feature count.

    No model is fitted. ``run.facts["unscored_stays"]`` records the number of stays with a null ``intime``.
    """
    n_missing = len(REGISTRY_FEATURES) - F.size(
        F.array_compact(assemble_vector(REGISTRY_FEATURES))
    )
    features = materialize(registry_features(sources)).withColumn(
        "n_missing", n_missing
    )
    passthrough_columns = [STAY, PATIENT, "n_missing"]
    scores = linear_model.score(features, passthrough_columns).withColumn(
        "model", F.lit(LOGISTIC.name)
    ), tree_models.score(features, passthrough_columns)

    def build(run: Run) -> None:
        run.write_table(
            RISKS,
            union_by_name(
                df.select("model", *passthrough_columns, "probability", "predicted")
                for df in scores
            ),
        )
        run.facts["unscored_stays"] = sources.icustays.filter(
            F.col("intime").isNull()
        ).count()
        log.info(
            "%d stays have no entry time and were not scored.",
            run.facts["unscored_stays"],
        )

    return Stage(features.sparkSession, out_dir, RISKS).produce(build)
