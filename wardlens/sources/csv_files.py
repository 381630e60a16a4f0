"""Read and write CSV with headers and RFC 4180 quoting. All text round-trips except NUL characters in quoted fields."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import store, estimate_num_tasks
from wardlens.functions.times import parse_time
from wardlens.functions.values import as_column, finite_or_null
from wardlens.sources.csv_records import has_unbalanced_quotes, assemble_records
from wardlens.sources.files import Location
from wardlens.sources.schemas import TableSchema, require_columns

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Keep part files small: gzip is not splittable, and Spark assigns files to tasks by compressed size.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 100_000,
}
# Common markers for a missing number, in addition to NaN and +/-infinity.
_NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "None")


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a DataFrame of any size as a directory of CSV part files that :func:`read_csv` reads back unchanged.

    The part files are gzipped if ``path`` ends in ``.gz``.
    """
    compression_options = _GZIP_OPTIONS if str(path).endswith(".gz") else {}
    df.write.options(
        header=header,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **_CSV_OPTIONS,
        **compression_options,
    ).csv(path)


def write_report(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    hide: Sequence[str] = (),
    header: bool = True,
) -> None:
    """Write a summary table as a single CSV file, sorting by ``order_by`` and dropping the ``hide`` columns."""
    report_df = df.repartition(1)
    report_df = report_df.sortWithinPartitions(*order_by) if order_by else report_df
    Location(df.sparkSession, path).publish(
        lambda staging_dir: write_csv(report_df.drop(*hide), staging_dir, header)
    )


def write_csv_file(
    df: DataFrame, path: str, order_by: Sequence[str] = (), hide: Sequence[str] = ()
) -> None:
    """Write a DataFrame of any size as a single CSV file with a header, dropping the ``hide`` columns.

    With ``order_by``, each task sorts and formats a bounded range of rows before the part files are concatenated.
    Sorting scans ``df`` several times, so pass a materialized DataFrame.
    """
    spark = df.sparkSession
    if order_by:
        df = df.repartitionByRange(
            estimate_num_tasks(spark, df.count()), *order_by
        ).sortWithinPartitions(*order_by)
    output_df = df.drop(*hide)
    # Casting to string drops trailing zeros from a timestamp's fractional seconds.
    output_df = output_df.withColumns(
        {
            c: as_column(c).cast("string")
            for c, dtype in output_df.dtypes
            if dtype == "timestamp_ntz"
        }
    )

    def write_parts(staging_dir: str) -> None:
        write_csv(output_df, staging_dir, header=False)
        write_report(output_df.limit(0), f"{staging_dir}/part-0")

    Location(spark, path).publish(write_parts)


def find_csv(base_dir: Location, schema: TableSchema) -> Location | None:
    """Find the table's CSV file or directory, if any: ``<name>.csv`` or ``_<name>.csv``, optionally gzipped."""
    csv_dir = base_dir / schema.csv_folder if schema.csv_folder else base_dir
    candidates = (
        csv_dir / f"{prefix}{schema.name}.csv{suffix}"
        for prefix in ("", "_")
        for suffix in ("", ".gz")
    )
    return next((candidate for candidate in candidates if candidate.exists()), None)


def read_csv_text(
    spark: SparkSession, path: str, position: str | None = None
) -> DataFrame:
    """Read every column of a CSV as a string, failing if the part files have different headers.

    Large files are parsed in parallel even if they have multiline fields, which one scan detects up front.
    If ``position`` names a column not in the file, it is added to order the records by file name and line number.
    """
    file = Location(spark, path)
    reader, read_path = _get_reader_and_path(file)
    csv_df = reader.options(
        header=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    ).csv(read_path)
    lines_df = _get_reader_and_path(file)[0].text(read_path, lineSep="\n")
    column_names = csv_df.columns
    position_cols = (
        {}
        if position in (None, *column_names)
        else {position: F.col("line_no").cast("string")}
    )
    if (
        not position_cols
        and not lines_df.filter(has_unbalanced_quotes("value")).count()
    ):
        return csv_df
    record_schema = ", ".join(
        f"field_{index} string" for index in range(len(column_names))
    )
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "mode": "FAILFAST"
    }
    # Unlike a projection, a generator prevents Spark from reparsing the record for every filter on a field.
    parsed_fields = F.inline(F.array(F.from_csv("record", record_schema, options)))
    return (
        assemble_records(lines_df)
        .select(parsed_fields, *position_cols.values())
        .toDF(*column_names, *position_cols)
    )


def read_csv(
    spark: SparkSession, path: str, schema: TableSchema, single_use: bool = False
) -> DataFrame:
    """Read the schema columns present in a CSV's header, cast to their declared types. Other columns are ignored.

    Event files without ``row_seq`` derive it from the record position. Events are parsed once into a scratch table
    so that item filters are pushed down to the scan. Set ``single_use`` to skip that copy when scanning only once.
    """
    has_row_seq = "row_seq" in schema.columns
    raw_df = read_csv_text(spark, path, "row_seq" if has_row_seq else None)
    require_columns(raw_df.columns, schema.required, path)
    typed_cols = {
        name: (
            parse_time(name, fractions=True)
            if name in schema.lenient_times
            else cast_column(name, data_type, path)
        )
        for name, data_type in schema.columns.items()
        if name in raw_df.columns
    }
    typed_df = raw_df.select(
        [column.alias(name) for name, column in typed_cols.items()]
    )
    return store(typed_df) if has_row_seq and not single_use else typed_df


def parse_feature_column(name: str, source: str) -> Column:
    """Parse a string column as double. Missing and non-finite values become null; malformed values fail the job."""
    return F.when(
        ~as_column(name).isin(*_NULL_MARKERS),
        finite_or_null(cast_column(name, "double", source)),
    )


def cast_column(name: str, data_type: str, source: str) -> Column:
    """Cast a string column to ``data_type``. NaN becomes null; malformed values fail the job."""
    raw_col = as_column(name)
    if data_type == "string":
        return raw_col
    cast_attempts = [raw_col.try_cast(data_type)]
    if data_type in ("int", "bigint"):
        # Exports often write a nullable integer as 123.0.
        cast_attempts.append(
            F.regexp_replace(raw_col, r"\.0*\z", "").try_cast(data_type)
        )
    cast_error = F.raise_error(
        F.concat(F.lit(f"Column {name} of {source} is not {data_type}: "), raw_col)
    )
    typed_col = F.when(raw_col != "", F.coalesce(*cast_attempts, cast_error))
    return F.nanvl(typed_col, F.lit(None)) if data_type == "double" else typed_col


def _get_reader_and_path(file: Location) -> tuple[DataFrameReader, str]:
    """Return a reader and the path it should use to load ``file``.

    Spark skips files whose names start with an underscore. A Hadoop ViewFs mount exposes such a file under
    another name, on any file system and without modifying it.
    """
    if not file.name.startswith("_"):
        return file.spark.read, file.path
    mount_table = f"csv{hashlib.sha256(file.uri().encode()).hexdigest()[:32]}"
    name = file.name.lstrip("_")
    return (
        file.spark.read.option(
            f"fs.viewfs.mounttable.{mount_table}.link./{name}", file.uri()
        ),
        f"viewfs://{mount_table}/{name}",
    )
