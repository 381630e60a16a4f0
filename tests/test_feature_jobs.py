"""Test the feature matrix jobs: feature store, CSV export, scoring from source records and group ablation."""

from pathlib import Path

import pytest
from pytest import approx

from tests.support import time_at, collect_by_key, make_df, write_input_tables
from wardlens.cli import main
from wardlens.plans.feature_store import Delivery, FeatureStore
from wardlens.queries import features, training
from wardlens.sources.csv_files import write_report
from wardlens.sources.schemas import CHARTEVENTS, LABEVENTS, STAY_FEED
from wardlens.sources.stages import Stage
from wardlens.sources.tables import SourceTables, read_table


def make_stay(subject_id, stay_id, hours):
    return {
        "subject_id": subject_id,
        "hadm_id": 1,
        "stay_id": stay_id,
        "intime": time_at(hours),
        "outtime": time_at(hours + 9),
    }


def make_heart_rate_event(row_seq, subject_id, stay_id, hours, value):
    return make_stay(subject_id, stay_id, 0) | {
        "row_seq": row_seq,
        "itemid": 220045,
        "charttime": time_at(hours),
        "valuenum": value,
    }


def make_feed_row(line_no, subject_id, stay_id, start_hour, end_hour):
    return (
        line_no,
        time_at(0),
        f"{subject_id},1,{stay_id},a,b,{time_at(start_hour)},{time_at(end_hour)}",
    )


@pytest.fixture
def records(spark, tmp_path_factory):
    stays = [make_stay(n, 10 * n, 0) for n in range(1, 6)] + [
        make_stay(3, 31, 100),
        make_stay(7, 70, 0) | {"intime": None},
    ]
    chart_events = [
        make_heart_rate_event(1, 1, 10, 1, 60),
        make_heart_rate_event(2, 2, 20, 1, 70),
        make_heart_rate_event(3, 2, 20, 21, 75),
        make_heart_rate_event(4, 3, 31, 101, 80),
    ]
    lab_events = [
        make_heart_rate_event(n, 1, 10, 3 - n, n)
        | {"itemid": 50912, "comments": 'see\n"note"'}
        for n in (1, 2)
    ]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("records"),
        icustays=stays,
        chartevents=chart_events,
        labevents=lab_events,
    )


def test_incremental_batch_is_atomic_and_updates_only_affected_patients(
    spark, records, tmp_path, monkeypatch
):
    def get_mean_heart_rates():
        cells = collect_by_key(store.cells(), "subject_id", "stay_id", "feature")
        return {
            key[:2]: getattr(cells.get((*key[:2], "heart_rate_mean")), "value", None)
            for key in cells
        }

    def simulate_failure(*args):
        raise RuntimeError("power cut")

    store = FeatureStore(SourceTables.read(spark, records), tmp_path)
    store.load()
    # Shift one stay's window onto an existing reading, reassign one stay to a new patient, and make one too short.
    feed = [
        make_feed_row(1, 2, 20, 20, 40),
        make_feed_row(2, 6, 30, 0, 9),
        make_feed_row(3, 4, 40, 0, 2),
        (4, time_at(0), "made-up junk"),
    ]
    tables = (
        (CHARTEVENTS, [make_heart_rate_event(5, 1, 10, 2, 70)]),
        (LABEVENTS, []),
        (STAY_FEED, feed),
    )
    batch = Delivery(*(make_df(spark, schema.ddl, rows) for schema, rows in tables))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(store, "_recompute", simulate_failure)
        store.apply(batch)
    assert get_mean_heart_rates() == {
        (1, 10): 60,
        (2, 20): 70,
        (3, 30): None,
        (4, 40): None,
        (5, 50): None,
    }

    store = FeatureStore(SourceTables.read(spark, records), tmp_path)
    store.load()
    for _ in range(2):
        store.apply(batch)
        assert get_mean_heart_rates() == {
            (1, 10): 65,
            (2, 20): 75,
            (3, 31): 80,
            (6, 30): None,
            (5, 50): None,
        }
    assert set(
        collect_by_key(store.patients.read().filter("version = 0"), "subject_id")
    ) == {5, 7}
    assert [row.line_no for row in store.stays.quarantine.read().collect()] == [4]


def test_records_are_scored_without_labels(spark, records, tiny_dir, tmp_path):
    Path(records, "label_death.parquet").unlink()
    assert (
        main(
            [
                "risk",
                "--input",
                records,
                "--models",
                tiny_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    run = Stage(spark, tmp_path, "risks").require()
    assert (
        len(collect_by_key(run.read_table("risks"), "model", "stay_id")) == 3 * 6
        and run.facts["unscored_stays"] == 1
    )


def test_feature_group_ablation_never_improves_objective(spark, data_root):
    ablations = collect_by_key(
        training.feature_group_ablation(spark, str(data_root / "sf0.1")), "left_out"
    )
    baseline = ablations.pop("none")
    assert (
        sum(baseline.n_features - row.n_features for row in ablations.values())
        == baseline.n_features
    )
    assert (
        0.72 <= baseline.auc_roc <= 0.95
        and baseline.auc_roc_loss == 0 < ablations["vitals"].auc_roc_loss
    )
    for row in ablations.values():
        assert row.objective >= baseline.objective and (row.n_train, row.n_test) == (
            baseline.n_train,
            baseline.n_test,
        )
        assert row.auc_roc_loss == approx(baseline.auc_roc - row.auc_roc)
