"""Shared test helpers. All patients, stays and readings built by the tests are synthetic."""

from __future__ import annotations

import csv
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlens.cluster import create_local_table
from wardlens.sources import schemas

ICU_ENTRY_TIME = datetime(2150, 3, 1, 22, 0)
NAN, INF = math.nan, math.inf


def time_at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp relative to ICU entry, which is late enough in the day for windows to cross midnight."""
    return ICU_ENTRY_TIME + timedelta(hours=hours, seconds=seconds)


def make_df(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    columns = StructType.fromDDL(ddl).names
    return create_local_table(
        spark,
        ddl,
        [
            tuple(map(row.get, columns)) if isinstance(row, dict) else row
            for row in rows
        ],
    )


def write_input_tables(spark, data_dir: Path, **rows_by_table) -> str:
    """Write all input tables and return their directory. Rows follow :func:`make_df`; omitted tables are empty."""
    for schema in vars(schemas).values():
        if isinstance(schema, schemas.TableSchema):
            df = make_df(spark, schema.ddl, rows_by_table.get(schema.name, []))
            pq.write_table(df.toArrow(), data_dir / f"{schema.name}.parquet")
    return str(data_dir)


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in a directory and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = conn.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match in any order, comparing doubles with a tolerance of 1e-9.

    ``p_value`` and ``density`` can be tiny, so they use only a relative tolerance (1e-7).
    """
    actual, expected = (
        rows if isinstance(rows, list) else rows.toArrow().to_pylist()
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    columns = sorted(
        actual[0],
        key=lambda name: (any(isinstance(row[name], float) for row in actual), name),
    )

    def sort_key(row: dict) -> list:
        return [
            (row[name] is None, row[name] if row[name] is not None else 0)
            for name in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in columns:
            a, b = actual_row[name], expected_row[name]
            if isinstance(a, float) and b is not None:
                rel_tol, abs_tol = (
                    (1e-7, 0) if name in ("p_value", "density") else (1e-9, 1e-9)
                )
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (name, actual_row, expected_row)


def read_report(path: str | Path) -> list[dict]:
    """Read a CSV report as a list of dicts with string values."""
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC from its definition by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan that Spark would execute, as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
