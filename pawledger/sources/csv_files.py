"""Read CSV files that each have their own header (RFC 4180, with CRLF or LF line endings).

Spark's CSV reader applies one column order to all files, cannot report a record's cell count, and rewrites line breaks
inside quotes. Files are therefore read as text lines, in blocks that Spark distributes across tasks, and multiline
records are reassembled by tracking the quote state. Lines stay in their block: only one summary per block, the
headers, and the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pawledger.operators.groups import stack
from pawledger.operators.skew import hot_key_join
from pawledger.storage import materialize, materialize_bucketed

# Quotes are treated as literals unless the cell both starts and ends with one.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
CELL_PATTERN = (
    rf'(?>"{QUOTED_CONTENT_PATTERN}"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
)
UNCLOSED_CELL_PATTERN = rf'"{QUOTED_CONTENT_PATTERN}\z'
ENDS_IN_QUOTES_PATTERN = (
    rf"\A(?:(?!{UNCLOSED_CELL_PATTERN}){CELL_PATTERN},)*+{UNCLOSED_CELL_PATTERN}"
)

BLOCK_KEYS = ["path", "block"]

# One column per initial state, holding whether a quoted cell is open after a line or block.
INITIAL_QUOTE_STATES = {"if_closed": False, "if_open": True}


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, pattern: str
) -> DataFrame:
    """Read every ``line`` of the files that match a glob pattern, with its ``path`` and ``block`` offset.

    Carriage returns are preserved. Spark's reader skips a leading byte-order mark.
    """
    lines_df = reader.option("recursiveFileLookup", "true").text(pattern, lineSep="\n")
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    block_offset = F.col("_metadata.file_block_start")
    return lines_df.select(
        path.alias("path"), block_offset.alias("block"), F.col("value").alias("line")
    )


def csv_records(
    lines_df: DataFrame, enrich_files: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return one row per data record, with its file's ``header``, a 1-based ``record_number`` and its raw ``cells``.

    ``lines_df`` is the output of ``read_file_lines`` in read order. It is eagerly materialized to scratch storage. A
    file without records yields one row with a null record number. Empty lines are skipped.

    ``enrich_files`` receives each file's ``path``, ``header`` and ``records`` count. The columns it adds are computed
    once per file and joined to all of that file's records.
    """
    lines_df = materialize_bucketed(
        _with_quote_transitions(lines_df), BLOCK_KEYS, "csv-lines"
    )
    lines_df = _compose_quote_transitions(lines_df, BLOCK_KEYS, "position")
    blocks_df = materialize(_summarize_blocks(lines_df), "csv-blocks")
    lines_df = materialize_bucketed(
        _assign_record_numbers(lines_df, blocks_df), BLOCK_KEYS, "csv-numbered"
    )
    merged_df = materialize(
        _merge_multiline_records(lines_df.filter("is_piece")), "csv-records"
    )

    header = F.coalesce(F.transform(_split_cells(F.col("record")), unquoted), F.array())
    files_df = (
        blocks_df.groupBy("path")
        .agg(F.greatest(F.sum("count") - 1, F.lit(0)).alias("records"))
        .join(merged_df.filter("record_number = 0"), "path", "left")
        .select("path", header.alias("header"), "records")
    )
    files_df = materialize(enrich_files(files_df), "csv-files")
    files_by_block_df = (
        blocks_df.select(BLOCK_KEYS).join(files_df, "path").hint("shuffle_hash")
    )
    records_df = stack(
        lines_df.filter("NOT is_piece")
        .join(files_by_block_df, BLOCK_KEYS)
        .withColumn("record", F.col("line")),
        hot_key_join(merged_df.filter("record_number > 0"), files_df, ["path"]),
        files_df.filter("records = 0"),
    )
    return records_df.select(
        *files_df.drop("records").columns,
        "record_number",
        _split_cells(F.col("record")).alias("cells"),
    )


def get_cell_by_header(heading: str, keep_quoted_empty: bool = False) -> Column:
    """Return the cell value for an exact header name.

    Empty cells become null, unless they are quoted and ``keep_quoted_empty`` is set.
    """
    return _parse_cell(F.get("cells", _get_header_index(heading)), keep_quoted_empty)


def get_header_indexes(headings: Iterable[str]) -> Column:
    """Return the index of each exact name in a file's ``header``, or -1 if it is missing."""
    return F.array(*map(_get_header_index, headings))


def get_cells_by_index(indexes_col: str, keep_quoted_empty: bool = False) -> Column:
    """Like ``get_cell_by_header``, but return an array, using indexes from ``get_header_indexes`` computed per file."""
    raw_cells = F.transform(indexes_col, lambda index: F.get("cells", index))
    return F.transform(raw_cells, lambda cell: _parse_cell(cell, keep_quoted_empty))


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unescaped).otherwise(cell)


def _get_header_index(heading: str) -> Column:
    return F.array_position("header", heading).cast("int") - 1


def _parse_cell(cell: Column, keep_quoted_empty: bool) -> Column:
    null_values = [""] if keep_quoted_empty else ["", '""']
    return F.when(~cell.isin(null_values), unquoted(cell))


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add each line's increasing ``position``, non-empty flag (``is_filled``) and quote state transition."""
    text = _strip_carriage_return(F.col("line"))
    has_quotes = F.col("line").contains('"')
    closes = F.when(
        has_quotes & ~text.rlike(rf"\A{QUOTED_CONTENT_PATTERN}\z"),
        text.rlike(rf'\A{QUOTED_CONTENT_PATTERN}"(?:,|\z)'),
    )
    reopens = F.concat(F.lit('"'), text).rlike(ENDS_IN_QUOTES_PATTERN)
    if_open = (
        F.when(F.isnull("closes"), True)
        .when(F.col("closes"), reopens)
        .otherwise(F.col("if_closed"))
    )
    transition_columns = {
        "is_filled": text != "",
        "closes": closes,
        "if_closed": has_quotes & text.rlike(ENDS_IN_QUOTES_PATTERN),
    }
    return lines_df.withColumns(
        {"position": F.monotonically_increasing_id(), **transition_columns}
    ).withColumn("if_open", if_open)


def _compose_quote_transitions(
    transitions_df: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Compose per-line or per-block quote state transitions cumulatively from the start of each group.

    ``closes`` indicates whether the next unescaped quote can end a cell, and is null if there is none. ``closes_later``
    indicates the same for the first such quote after the current line or block.
    """
    asc_window, desc_window = (
        Window.partitionBy(*keys).orderBy(direction(order_col))
        for direction in (F.asc, F.desc)
    )
    preceding, following = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    # A transition sets, keeps or flips the state, so the result depends on the last value set and the flips since.
    flipped = (
        F.count_if(F.col("if_closed") & ~F.col("if_open")).over(preceding) % 2 == 1
    )
    base_state = F.when(
        F.col("if_closed") == F.col("if_open"), F.col("if_open") != F.col("flipped")
    )
    states_before = {
        f"before_{name}": F.coalesce("setting", F.lit(initial)) != F.col("flipped")
        for name, initial in INITIAL_QUOTE_STATES.items()
    }
    states_after = {
        name: F.when(F.col(f"before_{name}"), F.col("if_open")).otherwise(
            F.col("if_closed")
        )
        for name in INITIAL_QUOTE_STATES
    }
    return (
        transitions_df.withColumn(
            "closes_later", F.last("closes", ignorenulls=True).over(following)
        )
        .withColumns(
            {"closes": F.coalesce("closes", "closes_later"), "flipped": flipped}
        )
        .withColumn("setting", F.last(base_state, ignorenulls=True).over(preceding))
        .withColumns(states_before)
        .withColumns(states_after)
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return each block's boundary quote states, the ``count`` of records starting in it, and the total ``before`` it."""

    def count_record_starts(initial_state: str, closes_beyond: bool) -> Column:
        is_continuation = F.col(f"before_{initial_state}") & F.coalesce(
            "closes", F.lit(closes_beyond)
        )
        return F.count_if(F.col("is_filled") & ~is_continuation)

    summaries_df = lines_df.groupBy(BLOCK_KEYS).agg(
        *(F.max_by(state, "position").alias(state) for state in INITIAL_QUOTE_STATES),
        F.min_by("closes", "position").alias("closes"),
        F.array(
            *(
                F.array(
                    count_record_starts(state, False), count_record_starts(state, True)
                )
                for state in INITIAL_QUOTE_STATES
            )
        ).alias("counts"),
    )
    begins_open = F.col("before_if_closed")
    closes_beyond = F.coalesce("closes_later", F.lit(False))
    record_count = F.col("counts")[begins_open.cast("int")][closes_beyond.cast("int")]
    return (
        _compose_quote_transitions(summaries_df, ["path"], "block")
        .select(
            *BLOCK_KEYS,
            begins_open.alias("begins_open"),
            closes_beyond.alias("closes_beyond"),
            record_count.alias("count"),
        )
        .withColumn(
            "before",
            F.sum("count").over(Window.partitionBy("path").orderBy("block"))
            - F.col("count"),
        )
    )


def _assign_record_numbers(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the lines of each record with its number. ``is_piece`` flags lines of a header or multiline record."""

    def is_in_quotes(state_prefix: str, closes_col: str) -> Column:
        state = F.when(F.col("begins_open"), F.col(f"{state_prefix}if_open")).otherwise(
            F.col(f"{state_prefix}if_closed")
        )
        return state & F.coalesce(closes_col, "closes_beyond")

    is_continuation = is_in_quotes("before_", "closes")
    has_continuation = is_in_quotes("", "closes_later")
    running_window = (
        Window.partitionBy(*BLOCK_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    records_started = F.count_if(F.col("is_filled") & ~is_continuation).over(
        running_window
    )
    return (
        # The hint shuffles the block summaries to the lines, even when the lines are small enough to broadcast.
        lines_df.join(blocks_df.hint("shuffle_hash"), BLOCK_KEYS)
        .withColumn("record_number", F.col("before") + records_started - 1)
        .filter(F.col("is_filled") | is_continuation)
        .withColumn(
            "is_piece",
            is_continuation | has_continuation | (F.col("record_number") == 0),
        )
        .select(*BLOCK_KEYS, "position", "line", "record_number", "is_piece")
    )


def _merge_multiline_records(fragments_df: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))
    return fragments_df.groupBy("path", "record_number").agg(
        F.array_join(sorted_lines["line"], "\n").alias("record")
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _split_cells(record: Column) -> Column:
    text = _strip_carriage_return(record)
    regex_cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({CELL_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), regex_cells).otherwise(F.split(text, ","))
