"""Parse and validate the feed of raw CSV lines that insert or update ICU stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import hours_between, parse_time
from wardlens.sources.schemas import ICUSTAYS, ID, TIME

OK = "ok"
HEADER = "header"
BAD_SHAPE = "bad_shape"
BAD_ID = "bad_id"
FIELDS = tuple(ICUSTAYS.columns)

# Possessive quantifiers keep matching linear in time and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
_ID_PATTERN = r"\A\d{1,18}\z"


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each line, plus the typed stay columns and ``los_hours`` for ``ok`` lines.

    ``from_csv`` is not used because it repairs stray and unclosed quotes instead of rejecting the line.
    A malformed timestamp becomes null and the line remains ``ok``.
    """
    split_df = feed_df.withColumn("fields", _split_csv_line(F.col("raw_line")))
    fields = F.col("fields")
    raw_cols = {name: F.get(fields, position) for position, name in enumerate(FIELDS)}
    is_well_formed = F.size(fields).eqNullSafe(len(FIELDS))
    status = F.when(~is_well_formed, BAD_SHAPE).when(
        fields == F.lit(list(FIELDS)), HEADER
    )
    for name, data_type in ICUSTAYS.columns.items():
        if data_type == ID:
            status = status.when(~raw_cols[name].rlike(_ID_PATTERN), BAD_ID)

    typed_cols = {
        name: F.when(
            (F.col("status") == OK) & (raw_cols[name] != ""),
            (
                parse_time(raw_cols[name])
                if data_type == TIME
                else raw_cols[name].cast(data_type)
            ),
        )
        for name, data_type in ICUSTAYS.columns.items()
    }
    parsed_df = (
        split_df.withColumn("status", status.otherwise(OK))
        .withColumns(typed_cols)
        .drop("fields")
    )
    return parsed_df.withColumn("los_hours", hours_between("intime", "outtime"))


def get_accepted_stays(parsed_df: DataFrame) -> DataFrame:
    """Return the typed stay records for lines with status ``ok``."""
    return parsed_df.filter(F.col("status") == OK).select(
        "line_no", *FIELDS, "los_hours"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine with their rejection reason. Header lines are skipped, not quarantined."""
    return parsed_df.filter(F.col("status").isin(BAD_SHAPE, BAD_ID)).select(
        "line_no", "received_at", "raw_line", "status"
    )


def _split_csv_line(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Most lines contain no quotes and skip regex matching.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
