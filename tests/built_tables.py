"""Small synthetic tables with a known signal and edge cases: missing values of every kind, outliers and hot keys."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import ICU_ENTRY_TIME, INF, NAN
from wardlens.sources.schemas import REGISTRY_FEATURES, REGISTRY_STAYS

ROWS = 1800
# Every third row duplicates the first but has its own id.
IS_DUPLICATE = np.arange(ROWS) % 3 == 0


def write_tables(output_dir: Path) -> str:
    """Write the registry, the risk scores and both event tables as Parquet, and return the directory path."""
    rng = np.random.default_rng(7)
    tables = {
        "registry_stays": _make_registry_columns(rng),
        "risk_scores": _make_score_columns(rng),
        "chartevents": _make_event_columns(rng),
        "labevents": _make_event_columns(rng),
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def _inject_special_values(rng: np.random.Generator, values: np.ndarray) -> pa.Array:
    """Replace about 5% of the values with null, NaN, positive or negative infinity, or negative zero."""
    bucket = rng.integers(100, size=len(values))
    return pa.array(
        np.select([bucket == n for n in range(4)], [NAN, INF, -INF, -0.0], values),
        mask=bucket == 4,
    )


def _make_registry_columns(rng: np.random.Generator) -> dict:
    z = {name: rng.normal(size=ROWS) for name in REGISTRY_FEATURES}
    source_indices = np.where(IS_DUPLICATE, 0, np.arange(ROWS))
    log_odds = 2 * (z["age"] + z["lactate_mean"] - z["sbp_min"])[source_indices] - 3
    features = {
        name: (
            pa.array((50 + 10 * values).astype(np.int32), mask=rng.random(ROWS) < 0.05)
            if REGISTRY_STAYS.columns[name] == "int"
            else _inject_special_values(
                rng, values * np.where(rng.random(ROWS) < 0.003, 1e6, 1)
            )
        )
        for name, values in z.items()
    }
    features["sodium_std"] = pa.nulls(ROWS, pa.float64())
    features["prev_dx_unknown_version_count"] = pa.array(np.zeros(ROWS, np.int32))
    ids = rng.permutation(np.append(np.arange(ROWS - 2) - 5, [-(2**63), 2**63 - 1]))
    died = np.where(
        IS_DUPLICATE, rng.random(ROWS) < 0.1, log_odds > rng.logistic(size=ROWS)
    )
    return {
        **dict.fromkeys(("stay_id", "subject_id", "hadm_id"), ids),
        "first_careunit": rng.choice(["Medical", "", None], ROWS),
        "intime": [ICU_ENTRY_TIME] * ROWS,
        "los_hours": np.where(died, 7.0, 70.0),
        "mortality": died.astype(np.int32),
        **{name: values.take(source_indices) for name, values in features.items()},
    }


def _make_score_columns(rng: np.random.Generator) -> dict:
    risk = rng.random(ROWS)
    model = rng.choice(["fine", "coarse", "constant", "no deaths"], ROWS)
    died = (rng.random(ROWS) < risk) & (model != "no deaths")
    return {
        "stay_id": np.where(IS_DUPLICATE, 0, np.arange(ROWS)),
        "model": model,
        "scored_at": [ICU_ENTRY_TIME] * ROWS,
        "score": _inject_special_values(
            rng,
            np.select(
                [model == "coarse", model == "constant"], [risk.round(1), 0.5], risk
            ),
        ),
        "mortality": pa.array(died.astype(np.int32), mask=rng.random(ROWS) < 0.05),
    }


def _make_event_columns(rng: np.random.Generator) -> dict:
    return {
        "row_seq": np.arange(ROWS),
        **dict.fromkeys(
            ("subject_id", "hadm_id", "stay_id"),
            np.where(IS_DUPLICATE, 0, rng.integers(400, size=ROWS)),
        ),
        "itemid": np.append(rng.integers(3, size=ROWS - 1), -1).astype(np.int32),
        "charttime": [ICU_ENTRY_TIME] * ROWS,
        "valuenum": _inject_special_values(
            rng, np.where(IS_DUPLICATE, 1.0, rng.lognormal(0, 5, ROWS))
        ),
    }
