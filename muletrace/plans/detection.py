"""Evaluate graph signals against the confirmed laundering attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from muletrace.operators.evaluation import detection_summary
from muletrace.operators.truth import (
    assign_blocks,
    attempts_by_typology,
    find_short_lines,
    truth_transfers,
)
from muletrace.session import run_concurrently
from muletrace.sources.lake import GRAPH_FEATURES, SHORT_PATTERN_LINES, Lake

TRUTH_TABLE = "evaluation/truth_transfers"
TYPOLOGIES_TABLE = "evaluation/attempts_by_typology"
DETECTION_TABLE = "evaluation/detection"

# Typology names are free text, so the report is capped at the top entries; the stored table has all of them.
_MAX_TYPOLOGIES_REPORTED = 100


def load_truth(lake: Lake, pattern_lines: DataFrame) -> DataFrame:
    """Write and return the ground-truth transfers in the pattern file. Lines with too few fields are quarantined."""
    blocks = assign_blocks(pattern_lines)
    ground_truth, _ = run_concurrently(
        lake.spark,
        lambda: lake.write(TRUTH_TABLE, truth_transfers(blocks)),
        lambda: lake.write(SHORT_PATTERN_LINES, find_short_lines(blocks)),
    )
    return ground_truth


def evaluate_detection(lake: Lake, pattern_lines: DataFrame) -> DataFrame:
    """Write and return a summary of how well the stored graph features detect the attempts in the pattern file."""
    ground_truth = load_truth(lake, pattern_lines)
    typologies = lake.write(TYPOLOGIES_TABLE, attempts_by_typology(ground_truth))
    lake.report(
        "attempts_by_typology",
        typologies.orderBy("place").limit(_MAX_TYPOLOGIES_REPORTED),
    )
    summary = lake.write(
        DETECTION_TABLE, detection_summary(ground_truth, lake.read(GRAPH_FEATURES))
    )
    lake.report("detection", summary)
    return summary
