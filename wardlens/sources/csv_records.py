"""Reassemble CSV records from lines that were read in parallel.

In multiline mode, Spark's CSV reader assigns a whole file to one task. However, a line break is inside a field
if and only if an odd number of quotes precede it, and that count is a running sum over the file's blocks.
This relies on the RFC 4180 rule that a field containing a quote must itself be quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.cluster import materialize_summary, store, estimate_num_tasks
from wardlens.errors import UnusableData
from wardlens.operators.relational import union_by_name

_BLOCK_KEYS = ["file", "block"]


def has_unbalanced_quotes(line: Column | str) -> Column:
    """Check whether a line has an odd number of quotes, meaning it starts or ends a multiline record."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def assemble_records(text_df: DataFrame) -> DataFrame:
    """Return each non-header ``record`` and its starting ``line_no`` from a text file scan.

    Lines are numbered across all files in file name order. Only blocks that contain part of a multiline record
    are shuffled; they are distributed evenly over a number of partitions that scales with their line count.
    """
    lines_df = store(
        text_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
            has_unbalanced_quotes("value").cast("int").alias("odd"),
        )
    )
    line_no = F.col("lines_before") + F.col("serial") - F.col("first_serial")
    blocks_df = _compute_block_offsets(lines_df)
    is_plain = F.col("plain")
    body_df = (
        lines_df.join(blocks_df, _BLOCK_KEYS)
        .withColumn("line_no", line_no)
        .filter("block > 0 or serial > first_serial")
    )

    num_shuffle_blocks, num_shuffle_lines = (
        blocks_df.filter(~is_plain).agg(F.count("*"), F.sum("lines")).first()
    )
    num_partitions = (
        min(
            num_shuffle_blocks,
            estimate_num_tasks(text_df.sparkSession, num_shuffle_lines),
        )
        if num_shuffle_blocks
        else 1
    )
    repartitioned_df = body_df.filter(~is_plain).repartitionById(num_partitions, "turn")
    running_odd_count = F.col("odds_before") + F.sum("odd").over(
        Window.partitionBy("turn").orderBy("line_no")
    )
    parity_df = repartitioned_df.select(
        "line_no", "line", "odd", running_odd_count.alias("odds_so_far")
    )
    is_single_line = F.expr("odd = 0 and odds_so_far % 2 = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    by_record = parity_df.filter(~is_single_line).groupBy(
        F.expr("(odds_so_far + 1) div 2")
    )
    multiline_df = by_record.agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines["line"], "\n").alias("line"),
    )

    records_df = union_by_name(
        df.select("line_no", "line")
        for df in (
            body_df.filter(is_plain),
            parity_df.filter(is_single_line),
            multiline_df,
        )
    )
    record = F.when(
        F.col("line").endswith("\r"), F.left("line", F.length("line") - 1)
    ).otherwise(F.col("line"))
    return records_df.filter(~F.col("line").isin("", "\r")).select(
        "line_no", record.alias("record")
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Count the lines before each block, both in total and with unbalanced quotes.

    A block is ``plain`` if each of its lines is a complete record; ``turn`` numbers the other blocks.
    Raises ``UnusableData`` on an unclosed quote or mismatched headers.
    """
    blocks_df = lines_df.groupBy(_BLOCK_KEYS).agg(
        F.count("*").alias("lines"),
        F.sum("odd").alias("odds"),
        F.min("serial").alias("first_serial"),
    )
    block_window = Window.orderBy(_BLOCK_KEYS)
    blocks_df = blocks_df.withColumns(
        {
            f"{c}_before": F.sum(c).over(block_window) - F.col(c)
            for c in ("lines", "odds")
        }
    )
    blocks_df = blocks_df.withColumn(
        "plain", F.expr("odds = 0 and odds_before % 2 = 0")
    )
    blocks_df = materialize_summary(
        blocks_df.withColumn(
            "turn", F.count_if(~F.col("plain")).over(block_window).cast("int")
        )
    )
    if (
        unclosed := blocks_df.groupBy("file")
        .agg(F.sum("odds").alias("odds"))
        .filter("odds % 2 = 1")
        .first()
    ):
        raise UnusableData(f"{unclosed.file} has a quote that is never closed.")
    header_ids_df = blocks_df.filter("block = 0").select(
        F.col("first_serial").alias("serial")
    )
    headers_df = (
        lines_df.filter("block = 0")
        .join(header_ids_df, "serial")
        .select(F.btrim("line", F.lit("\r")))
        .distinct()
    )
    if len(distinct_headers := headers_df.take(2)) > 1:
        raise UnusableData(
            f"The parts of a table have different headers: {[row[0] for row in distinct_headers]}."
        )
    return blocks_df
