"""Parser for the ground truth: confirmed laundering attempts in the block-structured pattern file.

    BEGIN LAUNDERING ATTEMPT - CYCLE: an optional note
    time,from bank,from account,to bank,to account,...
    END LAUNDERING ATTEMPT - CYCLE

Each line is assigned to the most recent marker. This is computed as a running aggregate, so parsing is parallel
regardless of the size of the file or of any single block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    posexplode,
    regexp_extract,
    sequence,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from muletrace.functions.text import parse_feed_timestamp, field_count, strip
from muletrace.functions.transfers import build_account_key
from muletrace.operators.ordering import (
    PARTITION_ID,
    sort_into_partitions,
    with_row_number,
    with_running_aggregates,
)

# Block markers, and the default typology for attempts that do not specify one.
BEGIN_MARKER = "BEGIN LAUNDERING ATTEMPT"
END_MARKER = "END LAUNDERING ATTEMPT"
UNKNOWN_TYPOLOGY = "UNKNOWN"

_MIN_FIELDS = 5


def _kind(line: Column) -> Column:
    return (
        when(line.startswith(BEGIN_MARKER), "BEGIN")
        .when(line.startswith(END_MARKER), "END")
        .when(field_count(line) >= _MIN_FIELDS, "transfer")
        .otherwise("short")
    )


def _parse_typology(begin_line: Column) -> Column:
    name = trim(
        regexp_extract(
            substring_index(begin_line, ":", 1), rf"\A{BEGIN_MARKER} - ([A-Z -]+)\z", 1
        )
    )
    return when(name != "", name).otherwise(UNKNOWN_TYPOLOGY)


def assign_blocks(pattern_lines: DataFrame) -> DataFrame:
    """Label each stripped, non-blank line with its ``kind`` and the most recently opened ``attempt_id``.

    ``typology`` is forward-filled from that attempt's BEGIN line, and is null once the attempt is closed.
    """
    line, kind = col("line"), col("kind")
    stripped = pattern_lines.select("line_no", strip(line).alias("line"))
    lines = sort_into_partitions(
        stripped.withColumn("kind", _kind(line)), ["line_no"]
    ).where(line != "")
    marker = struct(
        "line_no", when(kind == "BEGIN", _parse_typology(line)).alias("typology")
    )
    return with_running_aggregates(
        lines,
        keys=[],
        segment=col(PARTITION_ID),
        order=["line_no"],
        sums={"opened": (kind == "BEGIN").cast("long")},
        maxima={"last_marker": when(kind.isin("BEGIN", "END"), marker)},
    ).select(
        "line_no",
        "line",
        "kind",
        (col("opened") - 1).alias("attempt_id"),
        "last_marker.typology",
    )


def _is_inside_attempt(kind: str) -> Column:
    return (col("kind") == kind) & col("typology").isNotNull()


def truth_transfers(blocks: DataFrame) -> DataFrame:
    """Parse each transfer in an attempt into ``line_no``, ``attempt_id``, ``typology``, ``src``, ``dst`` and ``ts``."""
    fields = [get("fields", index) for index in range(_MIN_FIELDS)]
    return (
        blocks.where(_is_inside_attempt("transfer"))
        .withColumn("fields", split("line", ",", _MIN_FIELDS + 1))
        .select(
            "line_no",
            "attempt_id",
            "typology",
            build_account_key(fields[1], fields[2]).alias("src"),
            build_account_key(fields[3], fields[4]).alias("dst"),
            parse_feed_timestamp(fields[0]).alias("ts"),
        )
    )


def find_short_lines(blocks: DataFrame) -> DataFrame:
    """Return the lines inside an attempt that have too few fields to identify both accounts."""
    return blocks.where(_is_inside_attempt("short")).select(
        "line_no", "attempt_id", "line"
    )


def audit_blocks(blocks: DataFrame) -> DataFrame:
    """Summarize each attempt, including empty ones: its start line, terminator, and valid and short line counts."""
    is_begin = col("kind") == "BEGIN"
    is_same_attempt = col("audited") == col("attempt_id")
    # Also assign each BEGIN line to the previous attempt, which it implicitly closes if there was no END line.
    audited_id = explode(
        sequence(col("attempt_id") - is_begin.cast("long"), "attempt_id")
    )
    closed_by = (
        when(bool_or(col("kind") == "END"), "END")
        .when(bool_or(~is_same_attempt), "BEGIN")
        .otherwise("EOF")
    )
    return (
        blocks.withColumn("audited", audited_id)
        .where(col("audited") >= 0)
        .groupBy("audited")
        .agg(
            F.max(when(is_same_attempt & is_begin, col("typology"))).alias("typology"),
            F.max(when(is_same_attempt & is_begin, col("line_no"))).alias(
                "begin_line_no"
            ),
            closed_by.alias("closed_by"),
            count_if(_is_inside_attempt("transfer")).alias("n_transfers"),
            count_if(_is_inside_attempt("short")).alias("n_short"),
        )
        .withColumnRenamed("audited", "attempt_id")
    )


def get_attempt_accounts(truth: DataFrame) -> DataFrame:
    """Return the distinct ``attempt_id``, ``typology`` and ``account_id`` of ground-truth senders and receivers."""
    return truth.select(
        "attempt_id", "typology", explode(array("src", "dst")).alias("account_id")
    ).distinct()


def attempts_by_typology(truth: DataFrame) -> DataFrame:
    """Count attempts, transfers and accounts per typology, with the rank by attempt count in ``place``."""
    counts = (
        truth.select(
            "attempt_id",
            "typology",
            posexplode(array("src", "dst")).alias("end", "account_id"),
        )
        .groupBy("typology")
        .agg(
            count_distinct("attempt_id").alias("attempts"),
            count_if(col("end") == 0).alias("n_transfers"),
            count_distinct("account_id").alias("accounts"),
        )
    )
    ranked = with_row_number(counts, [desc("attempts"), "typology"], "place")
    return ranked.select(*counts.columns, col("place").cast("int"))
