"""Initial data profiling for a new feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from muletrace.operators.profile import describe_schema, profile_values
from muletrace.sources.lake import Lake

PROFILE_TABLE = "quality/feed_profile"


def profile_feed(
    lake: Lake,
    transfers: DataFrame,
    pattern_lines: DataFrame | None,
    sample_rows: int = 5,
    preview_lines: int = 30,
) -> DataFrame:
    """Report the feed's schema, sample rows and a pattern file preview, then write and return the feed's profile."""
    lake.report("feed_schema", describe_schema(transfers))
    lake.report("feed_sample", transfers.limit(sample_rows))
    if pattern_lines is not None:
        lake.report(
            "pattern_preview",
            pattern_lines.select("line_no", "line")
            .orderBy("line_no")
            .limit(preview_lines),
        )
    return lake.write(PROFILE_TABLE, profile_values(transfers))
