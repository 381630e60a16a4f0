"""Feature store for the corrected study, updated incrementally from late-arriving events and stay corrections.

The store holds the stays, the events for the study's items, and one row per patient: their first stay and, if it
is in the cohort, its outcome and features. Events outside every observation window are retained too, since a
corrected ``intime`` can shift a window to include them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, create_local_table, store
from wardlens.errors import MissingInput
from wardlens.functions.vectors import name_at, assemble_vector
from wardlens.operators.concepts import Item
from wardlens.operators.relational import restrict_to, union_by_name
from wardlens.plans.cohort import first_stays, with_mortality
from wardlens.plans.features import build_feature_matrix, feature_names
from wardlens.plans.ingest import StayStore
from wardlens.plans.study import (
    BODY_SIZE_ITEMS,
    CORRECTED,
    LABEL,
    PATIENT,
    STAY,
    STAY_KEYS,
)
from wardlens.sources.keyed_table import KeyedTable, merge_by_latest_version
from wardlens.sources.schemas import CHARTEVENTS, LABEVENTS, STAY_FEED
from wardlens.sources.tables import SourceTables, has_table, read_table


@dataclass(frozen=True)
class Delivery:
    """New events and raw stay feed lines. ``row_seq`` identifies an event across all batches."""

    chartevents: DataFrame
    labevents: DataFrame
    feed: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, batch_dir: str) -> Delivery:
        """Read a batch from ``batch_dir``. Missing tables are treated as empty, but at least one must exist."""
        schemas = CHARTEVENTS, LABEVENTS, STAY_FEED
        tables = {
            schema.name: read_table(spark, batch_dir, schema)
            for schema in schemas
            if has_table(spark, batch_dir, schema)
        }
        if not tables:
            raise MissingInput(f"{batch_dir} holds no readings and no feed.")
        return cls(
            *(
                tables.get(schema.name) or create_local_table(spark, schema.ddl, [])
                for schema in schemas
            )
        )


class FeatureStore:
    """Feature store in ``out_dir``. ``sources`` provides the initial load and the static tables."""

    def __init__(self, sources: SourceTables, out_dir: str):
        self.spark = sources.icustays.sparkSession
        self.sources = sources
        self.stays = StayStore(self.spark, out_dir)
        self.chart = KeyedTable(self.spark, f"{out_dir}/chartevents", _drop_duplicates)
        self.labs = KeyedTable(self.spark, f"{out_dir}/labevents", _drop_duplicates)
        self.patients = KeyedTable(
            self.spark,
            f"{out_dir}/features",
            merge_by_latest_version([PATIENT], "version"),
        )

    def load(self) -> None:
        """Run the initial load and compute its features. Does nothing if already loaded."""
        if self.patients.last_batch() is None:
            sources = self.sources
            run_concurrently(
                self.spark,
                [
                    partial(self.stays.load, sources.icustays),
                    *self._additions(sources, 0),
                ],
            )
            self._recompute(sources.icustays.select(PATIENT), 0)

    def apply(self, batch: Delivery) -> None:
        """Ingest a batch and recompute features for the affected patients. Invalid feed lines are quarantined.

        Features are committed atomically as the last step. After an interruption, reapply the same batch; this is
        safe even if it had already completed.
        """
        if (last_version := self.patients.last_batch()) is None:
            raise MissingInput(
                f"{self.patients.stage.folder} holds no first load to apply a delivery to."
            )
        merge_feed = partial(self.stays.merge, batch.feed, last_version + 1)
        corrected_stays, *_ = run_concurrently(
            self.spark, [merge_feed, *self._additions(batch, last_version + 1)]
        )
        # A changed stay affects both its current patient and the patient who had it as their first stay until now.
        affected_stays = union_by_name(
            [corrected_stays.select(STAY), batch.chartevents.select(STAY)]
        ).distinct()
        patient_dfs = restrict_to(
            self.stays.read(), corrected_stays, STAY
        ), restrict_to(self.patients.read(), affected_stays, STAY)
        self._recompute(
            union_by_name(df.select(PATIENT) for df in (*patient_dfs, batch.labevents)),
            last_version + 1,
        )

    def cells(self) -> DataFrame:
        """Return one row per cohort stay and ``feature`` with a non-null ``value``, plus the patient and outcome."""
        exploded = self.patients.read().select(
            "*", F.posexplode("features").alias("position", "value")
        )
        feature = name_at("position", feature_names(CORRECTED)).alias("feature")
        return exploded.select(STAY, feature, PATIENT, LABEL, "value").filter(
            F.col("value").isNotNull()
        )

    def _additions(self, batch: Delivery | SourceTables, version: int) -> list[partial]:
        def select_study_events(events: DataFrame, items: Sequence[Item]) -> DataFrame:
            study_events = events.filter(
                F.col("itemid").isin([item.code for item in items])
            )
            return study_events.drop("storetime", "valueuom", "comments")

        return [
            partial(
                self.chart.upsert,
                select_study_events(
                    batch.chartevents, CORRECTED.vital_items + BODY_SIZE_ITEMS
                ),
                version,
            ),
            partial(
                self.labs.upsert,
                select_study_events(batch.labevents, CORRECTED.lab_items),
                version,
            ),
        ]

    def _recompute(self, affected_patients: DataFrame, version: int) -> None:
        """Upsert one row per affected patient. Features are null for patients not currently in the cohort."""
        affected_patients = store(affected_patients.distinct())
        stays = self.stays.read().select(*STAY_KEYS, "intime", "outtime")
        index_stays = first_stays(
            restrict_to(stays, affected_patients, PATIENT), CORRECTED
        )
        index_stays = store(with_mortality(index_stays, self.sources.label_death))
        cohort = index_stays.filter(F.col("los_hours") >= CORRECTED.min_stay_hours)
        sources = replace(
            self.sources,
            chartevents=self.chart.read(partial(restrict_to, members=cohort, key=STAY)),
            labevents=self.labs.read(partial(restrict_to, members=cohort, key=PATIENT)),
        )
        feature_vector = assemble_vector(feature_names(CORRECTED)).alias("features")
        features = build_feature_matrix(cohort, sources, CORRECTED).select(
            PATIENT, feature_vector
        )
        updates = affected_patients.join(
            index_stays.select(PATIENT, STAY, LABEL), PATIENT, "left"
        ).join(features, PATIENT, "left")
        self.patients.upsert(updates.withColumn("version", F.lit(version)), version)


def _drop_duplicates(events: DataFrame) -> DataFrame:
    return events.distinct()
