"""Parallel record parsing for CSV files whose quoted values may span lines.

Whether a line starts inside quotes depends on all preceding lines. However, each line's end state can be computed
independently for both start states. These transitions compose, so a prefix scan resolves every state: first over the
lines of each file split, for both initial states of the split, and then over one row per split. The same two passes
count the records, which numbers them in file order without a global sort.

A quote opens a value only at the start of a field. Elsewhere outside a quoted value it is literal, as in ``3.5" disk``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tiercraft.storage import Scratch

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# Zero or more complete fields followed by an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_FIELD_PATTERN = rf'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+),'
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"'
# The two possible initial states of a line or split, mapped to whether each is inside a quoted value.
_INITIAL_QUOTE_STATES = {"out": False, "in": True}


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted value spans multiple lines. The scan stops at the first match."""
    return (
        not spark.read.text(path)
        .where(_ends_inside_quotes(F.col("value"), False))
        .isEmpty()
    )


def scan_records(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Return the ``file``, ``is_header``, ``record_no`` and ``text`` of each record in a CSV file or folder.

    Accepts LF, CRLF and CR line endings and skips empty lines. Each file's first record is its header. Data records are
    numbered from 1 across all files, in file name order. An unclosed quote raises ``ValueError``.
    """
    lines = scratch.store(_scan_lines(_read_lines(spark, path)))
    splits = scratch.store(_scan_splits(lines))
    if malformed_file := splits.where("is_unclosed").agg(F.min("file")).first()[0]:
        raise ValueError(f"{malformed_file} has a quote that is never closed")

    def resolve(name: str) -> Column:
        return F.when(F.col("split_inside"), F.col(f"{name}_if_in")).otherwise(
            F.col(f"{name}_if_out")
        )

    # Safe to broadcast: there are no more splits than Spark already listed to plan the scan.
    resolved_lines = lines.join(F.broadcast(splits), ["file", "split"]).where(
        resolve("inside") | ~_is_empty_line()
    )
    resolved_lines = resolved_lines.withColumns(
        {
            "is_header": F.col("n_before") + resolve("n_records") == 1,
            "record_no": F.col("shift") + resolve("n_records"),
            "is_partial": resolve("inside") | resolve("ends"),
        }
    )
    keys = ["file", "is_header", "record_no"]
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    multiline_records = (
        resolved_lines.where("is_partial")
        .groupBy(*keys)
        .agg(F.array_join(sorted_lines["line"], ""))
    )
    records = (
        resolved_lines.where("NOT is_partial")
        .select(*keys, "line")
        .union(multiline_records)
    )
    return records.select(*keys, F.rtrim("line", F.lit("\r\n")).alias("text"))


def parse_record_fields(text: Column) -> Column:
    """Parse a record into field values. Unquoted empty fields become null, and text after a closing quote is kept."""

    def parse_field(field: Column) -> Column:
        quoted = F.replace(
            F.regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(quoted, F.regexp_replace(field, _QUOTED_PREFIX_PATTERN, ""))
        return F.when(field.startswith('"'), unquoted).when(field != "", field)

    return F.transform(
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        parse_field,
    )


def _ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    text = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(line.contains('"'), text.rlike(_UNCLOSED_QUOTE_PATTERN)).otherwise(
        starts_inside
    )


def _is_empty_line() -> Column:
    return F.col("line").isin("\n", "\r\n", "\r")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its terminator, its position in its split, and its end state for both initial states."""
    terminated_line = F.concat("value", F.lit("\n"))
    has_bare_cr = F.instr("value", "\r").between(1, F.length("value") - 1)
    segments = F.when(
        has_bare_cr, F.split(terminated_line, r"(?<=\r)(?!\n)")
    ).otherwise(F.array(terminated_line))
    metadata_columns = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("split")
    lines = spark.read.text(path, lineSep="\n").select(
        *metadata_columns, F.explode(segments).alias("line")
    )
    end_states = {
        f"ends_if_{state}": _ends_inside_quotes(F.col("line"), inside)
        for state, inside in _INITIAL_QUOTE_STATES.items()
    }
    return lines.withColumns({"line_no": F.monotonically_increasing_id(), **end_states})


def _prefix_scan_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute each row's start (``inside``) and end (``ends``) quote state by prefix scan, for both initial states.

    Each row is a transition that preserves the state, toggles it, or resets it to a constant. The current state is
    therefore the last reset value, inverted once for each toggle since.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(
        "is_flipped",
        F.count_if(F.expr("ends_if_out AND NOT ends_if_in")).over(preceding) % 2 == 1,
    )
    reset_state = F.expr(
        "IF(ends_if_out = ends_if_in, ends_if_out != is_flipped, NULL)"
    )
    df = df.withColumn(
        "last_set", F.last(reset_state, ignorenulls=True).over(preceding)
    )
    state_columns = {}
    for state, initially_inside in _INITIAL_QUOTE_STATES.items():
        starts_inside = F.coalesce("last_set", F.lit(initially_inside)) != F.col(
            "is_flipped"
        )
        ends_inside = F.when(starts_inside, F.col("ends_if_in")).otherwise(
            F.col("ends_if_out")
        )
        state_columns |= {
            f"inside_if_{state}": starts_inside,
            f"ends_if_{state}": ends_inside,
        }
    return df.withColumns(state_columns).drop("is_flipped", "last_set")


def _scan_lines(lines: DataFrame) -> DataFrame:
    """Add each line's quote state and running count of record starts (``n_records``) for both initial split states."""
    window = Window.partitionBy("file", "split").orderBy("line_no")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    record_counts = {
        state: F.count_if(~F.col(f"inside_if_{state}") & ~_is_empty_line()).over(
            cumulative
        )
        for state in _INITIAL_QUOTE_STATES
    }
    return _prefix_scan_quote_state(lines, window).withColumns(
        {f"n_records_if_{state}": count for state, count in record_counts.items()}
    )


def _scan_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, count of preceding records in its file, and record number offset."""
    end_states = (
        F.max_by(f"ends_if_{state}", "line_no").alias(f"ends_if_{state}")
        for state in _INITIAL_QUOTE_STATES
    )
    totals = (
        F.max(f"n_records_if_{state}").alias(f"n_if_{state}")
        for state in _INITIAL_QUOTE_STATES
    )
    window = Window.partitionBy("file").orderBy("split")
    n_records = F.expr("IF(inside_if_out, n_if_in, n_if_out)")
    splits = _prefix_scan_quote_state(
        lines.groupBy("file", "split").agg(*end_states, *totals), window
    )
    n_data_rows = n_records - ((F.col("n_before") == 0) & (n_records > 0)).cast("long")
    return splits.withColumn(
        "n_before", F.sum(n_records).over(window) - n_records
    ).select(
        "file",
        "split",
        F.col("inside_if_out").alias("split_inside"),
        "n_before",
        (F.sum(n_data_rows).over(Window.orderBy("file", "split")) - n_records).alias(
            "shift"
        ),
        (F.col("ends_if_out") & F.isnull(F.lead("split").over(window))).alias(
            "is_unclosed"
        ),
    )
