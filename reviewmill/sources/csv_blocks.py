"""Split large CSV files into records in parallel blocks, using the same grammar as for small files.

Review texts contain line breaks, so a task that starts mid-file cannot tell whether it is inside a quoted
field. Each line is therefore evaluated for both start states: does it end inside a quoted field if it starts
outside one, and if it starts inside one? These transitions are composed within each block and then, from one
summary per block, across the file. This resolves the actual quote state and record number of every line.

A task reads a block's lines in order, so it scans them batch by batch without buffering or sorting the block.
The broadcast data has one row per block, like Spark's own list of input splits.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reviewmill.functions import csv_text
from reviewmill.scale.scratch import materialize
from reviewmill.sources.csv_records import bind_fields, with_header_layout

_BLOCK_KEY = ["file_name", "block"]
_START_STATES = ("from_outside", "from_inside")
# Per block start state: whether a line starts and ends inside quotes, and how many records end before it.
_PARSE_STATE_COLUMNS = {
    f"{prefix}_{start_state}": data_type
    for prefix, data_type in {
        "continued": "boolean",
        "continues": "boolean",
        "ended": "bigint",
    }.items()
    for start_state in _START_STATES
}


def split_lines(text_df: DataFrame) -> DataFrame:
    """Parse lines from Spark's text source into records with the schema described in ``csv_records``."""
    lines = _assign_blocks(text_df)
    blocks = materialize(_summarize_blocks(lines))
    header_lines = _assign_record_numbers(
        lines, blocks.filter(col("records_before") <= col("header_no"))
    ).filter("is_header")
    header_records = _assemble_records(header_lines.withColumn("whole", lit(False)))
    headers = with_header_layout(
        header_records.select("file_name", col("record").alias("header"))
    )

    # Keep only the header of a file that ends inside quotes, so the unclosed field is never assembled.
    block_metadata = materialize(blocks.join(headers, "file_name", "left"))
    numbered_lines = _assign_record_numbers(
        lines, block_metadata.filter(~col("unclosed_quote"))
    )
    records = _assemble_records(numbered_lines).filter(col("record") != "")
    malformed = block_metadata.filter(
        col("unclosed_quote") & (col("block") == 0)
    ).withColumn("is_header", lit(True))
    return bind_fields(
        records.unionByName(
            malformed.select(records.columns[:-1]), allowMissingColumns=True
        )
    )


def _assign_blocks(text_df: DataFrame) -> DataFrame:
    """Tag each line with its file name and block offset."""
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*_BLOCK_KEY, "line")


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` that increases within each block, and each line's end state for both start states."""
    line = col("line")
    return lines.select(
        "*",
        monotonically_increasing_id().alias("line_no"),
        (~line.isin("", "\r")).alias("filled"),
        csv_text.has_unclosed_quote(line).alias("from_outside"),
        csv_text.has_unclosed_quote(concat(lit('"'), line)).alias("from_inside"),
    )


def _with_parse_state(transitions: DataFrame) -> DataFrame:
    """Add ``_PARSE_STATE_COLUMNS``. The input must consist of whole blocks with their lines still in read order."""
    state_schema = StructType.fromDDL(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _PARSE_STATE_COLUMNS.items()
        )
    )
    return transitions.mapInArrow(
        _scan_parse_state, StructType([*transitions.schema, *state_schema])
    )


def _scan_parse_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the ``_compose_transitions`` logic to the lines of each block.

    Only the quote state and record count for both start states are carried between batches.
    """
    current_block = None
    for block, lines in _split_batches_by_block(batches):
        if block != current_block:
            current_block = block
            state = np.array([[False], [True]])
            record_count = np.zeros((2, 1), np.int64)
        outside, inside = (
            lines[name].to_numpy(zero_copy_only=False) for name in _START_STATES
        )
        flipped = np.logical_xor.accumulate(outside & ~inside)
        last_reset_index = np.maximum.accumulate(
            np.where(outside == inside, np.arange(len(lines)), -1)
        )
        ends_inside = (
            np.where(
                last_reset_index >= 0, (outside != flipped)[last_reset_index], state
            )
            != flipped
        )
        states = np.hstack([state, ends_inside])
        counts = np.hstack([record_count, ~ends_inside]).cumsum(axis=1)
        state = states[:, -1:]
        record_count = counts[:, -1:]
        state_columns = [*states[:, :-1], *ends_inside, *counts[:, :-1]]
        yield pa.record_batch(
            [*lines.columns, *state_columns],
            [*lines.column_names, *_PARSE_STATE_COLUMNS],
        )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split batches at block boundaries and yield each slice with its block key."""
    for batch in filter(len, batches):
        key_changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEY)
        )
        boundaries = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield [batch[name][start].as_py() for name in _BLOCK_KEY], batch[start:stop]


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each transition's two end states with the cumulative result of all transitions up to it.

    A transition preserves the state, flips it, or resets it to a constant. Only the last reset and the
    flips after it affect the result.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    flipped = col("flipped")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    with_parity = transitions.withColumn(
        "flipped", count_if(outside & ~inside).over(running_window) % 2 == 1
    )
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    end_states = {
        name: coalesce(last_reset, lit(name == "from_inside")) != flipped
        for name in _START_STATES
    }
    return with_parity.withColumns(end_states).drop("flipped")


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Compute ``starts_inside`` and ``records_before`` per block, plus its file's ``header_no`` and ``unclosed_quote``.

    Empty lines count as records, so ``header_no`` equals the number of leading empty lines in the file.
    """
    line_states = _with_parse_state(_with_quote_transitions(lines).drop("line"))
    blocks = line_states.groupBy(_BLOCK_KEY).agg(
        *(max_by(f"continues_{name}", "line_no").alias(name) for name in _START_STATES),
        *(
            count_if(~col(f"continues_{name}")).alias(f"ends_{name}")
            for name in _START_STATES
        ),
        (F.min(when(col("filled"), col("line_no"))) - F.min("line_no")).alias(
            "empty_lines"
        ),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_inside = lag("from_outside", 1, False).over(file_window)
    with_start_state = _compose_transitions(blocks, file_window).withColumn(
        "starts_inside", starts_inside
    )
    record_count = _select_by_start_state("ends_")
    with_offsets = with_start_state.withColumn(
        "records_before", F.sum(record_count).over(file_window) - record_count
    )
    header_no = first(
        col("records_before") + col("empty_lines"), ignorenulls=True
    ).over(full_file_window)
    return with_offsets.select(
        *_BLOCK_KEY,
        "starts_inside",
        "records_before",
        when(header_no < F.sum(record_count).over(full_file_window), header_no).alias(
            "header_no"
        ),
        last("from_outside").over(full_file_window).alias("unclosed_quote"),
    )


def _assign_record_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the lines of the given blocks with ``record_no``, ``is_header`` and ``whole`` (a single-line record)."""
    block_lines = lines.join(broadcast(blocks), _BLOCK_KEY, "left_semi")
    line_states = _with_parse_state(_with_quote_transitions(block_lines)).join(
        broadcast(blocks), _BLOCK_KEY
    )
    is_whole = ~_select_by_start_state("continued_") & ~_select_by_start_state(
        "continues_"
    )
    numbered_lines = line_states.withColumns(
        {
            "record_no": col("records_before") + _select_by_start_state("ended_"),
            "whole": is_whole,
        }
    )
    temp_columns = [
        *_START_STATES,
        *_PARSE_STATE_COLUMNS,
        "filled",
        "starts_inside",
        "records_before",
        "header_no",
    ]
    return numbered_lines.withColumn(
        "is_header", col("record_no") == col("header_no")
    ).drop(*temp_columns)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble numbered lines into a final ``record`` column after the metadata. Only multiline records are shuffled."""
    metadata_columns = [
        name
        for name in lines.columns
        if name not in ("block", "line_no", "line", "record_no", "whole")
    ]
    sorted_lines = sort_array(collect_list(struct("block", "line_no", "line")))["line"]
    multiline = (
        lines.filter(~col("whole"))
        .groupBy(*metadata_columns, "record_no")
        .agg(array_join(sorted_lines, "\n"))
    )
    records = (
        lines.filter("whole")
        .select(*metadata_columns, "line")
        .union(multiline.drop("record_no"))
    )
    return records.select(
        *metadata_columns, csv_text.strip_trailing_cr(col("line")).alias("record")
    )


def _select_by_start_state(prefix: str = "") -> Column:
    """Select the prefixed column that matches the block's actual start state."""
    return when(col("starts_inside"), col(f"{prefix}from_inside")).otherwise(
        col(f"{prefix}from_outside")
    )
