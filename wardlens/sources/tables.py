"""Readers for Parquet and CSV input tables. Columns are resolved by name."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, create_local_table, store
from wardlens.errors import MissingInput
from wardlens.sources.csv_files import (
    parse_feature_column,
    find_csv,
    read_csv,
    read_csv_text,
    cast_column,
)
from wardlens.sources.files import Location
from wardlens.sources.schemas import (
    LABEL_DEATH,
    STAY_COLUMNS,
    STUDY_TABLES,
    TableSchema,
    require_columns,
)
from wardlens.sources.stages import Stage

_CSV_EXTENSIONS = (".csv", ".csv.gz")
_ROW_INDEX_BITS = 40


@dataclass(frozen=True)
class SourceTables:
    """The study's seven input tables."""

    patients: DataFrame
    admissions: DataFrame
    icustays: DataFrame
    label_death: DataFrame
    chartevents: DataFrame
    labevents: DataFrame
    diagnoses_icd: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        labelled: bool = True,
        single_use: bool = False,
    ) -> SourceTables:
        """Read all inputs with :func:`read_table`. If ``labelled`` is false, use an empty table for the labels."""

        def read_source(schema: TableSchema) -> DataFrame:
            should_read = labelled or schema is not LABEL_DEATH
            return (
                read_table(spark, folder, schema, single_use)
                if should_read
                else create_local_table(spark, schema.ddl, [])
            )

        return cls(
            *run_concurrently(
                spark, [partial(read_source, schema) for schema in STUDY_TABLES]
            )
        )


def find_table(spark: SparkSession, folder: str, schema: TableSchema) -> Location:
    """Return the storage path of an input table.

    ``folder`` must contain ``<name>.parquet`` or CSV files (see :func:`find_csv`), or be the output directory
    of the job that loaded them.
    """
    root = Location(spark, folder)
    parquet_name = f"{schema.name}.parquet"
    if (parquet_path := root / parquet_name).exists():
        return parquet_path
    if csv_path := find_csv(root, schema):
        return csv_path
    stage_output = Stage(spark, folder).latest()
    if stage_output is None or schema.name not in stage_output.schemas:
        raise MissingInput(
            f"{folder} holds no table {schema.name!r}, as Parquet or as CSV."
        )
    return stage_output.folder / parquet_name


def has_table(spark: SparkSession, folder: str, schema: TableSchema) -> bool:
    """Return whether the table exists directly in ``folder`` as Parquet or CSV."""
    root = Location(spark, folder)
    return (root / f"{schema.name}.parquet").exists() or find_csv(
        root, schema
    ) is not None


def get_table_fingerprints(
    spark: SparkSession, folder: str, schemas: Iterable[TableSchema]
) -> dict[str, str]:
    """Map each table's path to its fingerprint, used to prevent a stage from resuming after its input changes."""
    table_paths = (find_table(spark, folder, schema) for schema in schemas)
    return {table_path.path: table_path.stamp() for table_path in table_paths}


def read_table(
    spark: SparkSession, folder: str, schema: TableSchema, single_use: bool = False
) -> DataFrame:
    """Read an input table with exactly the columns and types declared in its schema.

    Fails fast if the table or a required column is missing. For ``single_use``, see :func:`read_csv`.
    """
    path = find_table(spark, folder, schema).path
    source_df = (
        read_csv(spark, path, schema, single_use)
        if path.endswith(_CSV_EXTENSIONS)
        else spark.read.parquet(path)
    )
    require_columns(
        source_df.columns, schema.required, f"Table {schema.name} in {folder}"
    )
    return _conform_to_schema(source_df, schema)


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table with arbitrary columns from Parquet or from CSV with a header row.

    For CSV, ID, unit and time columns are identified by name and all other columns must be numeric. Empty
    cells, ``NA``, ``nan`` and infinities become null; any other text fails the job with an error naming the column.
    """
    path = str(path)
    if not Location(spark, path).exists():
        raise MissingInput(f"There is no feature file {path}.")
    if not path.endswith(_CSV_EXTENSIONS):
        return spark.read.parquet(path)

    def parse_column(name: str) -> Column:
        if name == "mortality":
            return F.coalesce(
                F.col(name).try_cast("boolean").cast("int"),
                cast_column(name, "int", path),
            )
        return (
            cast_column(name, STAY_COLUMNS[name], path)
            if name in STAY_COLUMNS
            else parse_feature_column(name, path)
        )

    raw_df = read_csv_text(spark, path)
    return store(
        raw_df.select([parse_column(name).alias(name) for name in raw_df.columns])
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a streaming DataFrame."""
    if not Location(spark, folder).exists():
        raise MissingInput(
            f"There is no landing folder {folder} for table {schema.name!r}."
        )
    reader = spark.readStream.schema(schema.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast columns to their declared types and fill missing optional columns with null."""
    if "row_seq" in schema.columns and "row_seq" not in df.columns:
        df = _add_row_seq(df)
    source_exprs = {
        name: name if name in df.columns else "null" for name in schema.columns
    }
    return df.selectExpr(
        *(
            f"cast({source_exprs[name]} as {dtype}) as {name}"
            for name, dtype in schema.columns.items()
        )
    )


def _add_row_seq(parquet_df: DataFrame) -> DataFrame:
    """Add a ``row_seq`` column ordered by file path and row index. Preserves predicate pushdown."""
    indexed_df = parquet_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    files_df = (
        indexed_df.select("_file")
        .distinct()
        .withColumn("_place", F.row_number().over(Window.orderBy("_file")))
    )
    file_offset = F.shiftleft(F.col("_place").cast("long"), _ROW_INDEX_BITS)
    # Safe to broadcast: there is one row per file, and Spark already holds the file listing in memory.
    return indexed_df.join(F.broadcast(files_df), "_file").withColumn(
        "row_seq", file_offset + F.col("_row")
    )
