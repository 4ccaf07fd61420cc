"""Tests for CSV schema inference. All files are synthetic."""

from datetime import date, datetime

import pytest

from muletrace.operators.inference import infer_columns, read_inferred
from muletrace.plans.ingest import infer_folder_schemas
from muletrace.queries import intake, intake_sql
from tests.support import (
    NOON,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
    write_inputs,
)
from tests.test_intake import make_deliveries

HEADER = '﻿n,n,"a, b",,code,day,at,nothing,n'
TYPICAL_LINE = '12,-1.5,TRUE,x,17,2024-02-29,2022/09/01 10:00,"",1234567890123456789'
OUTLIER_LINE = "twelve,3,fAlse,,017,2023-02-29,2022-09-01T10:00:59,,0"
FILES = {
    1: [
        "",
        HEADER,
        *[TYPICAL_LINE] * 19,
        OUTLIER_LINE,
        HEADER[1:],
        "too,short",
        TYPICAL_LINE.replace("x", 'x"'),
    ],
    2: ["only,a header"],
    3: ['"badly"quoted,header', "1,2"],
    4: ["nearly", *["1"] * 18, "one"],
}


def test_infers_column_types_per_file(spark, tmp_path):
    lines = [
        (delivery_id, line_no, line)
        for delivery_id, content in FILES.items()
        for line_no, line in enumerate(content)
    ]
    input_dir = write_inputs(tmp_path, feed_lines=lines)
    expected = [
        (1, 1, "n", "bigint", 20, 0, 1),
        (1, 2, "n_1", "double", 20, 0, 0),
        (1, 3, "a, b", "boolean", 20, 0, 0),
        (1, 4, None, "string", 19, 1, 0),
        (1, 5, "code", "string", 20, 0, 0),
        (1, 6, "day", "date", 20, 0, 1),
        (1, 7, "at", "timestamp_ntz", 20, 0, 0),
        (1, 8, "nothing", "string", 0, 20, 0),
        (1, 9, "n_2", "double", 20, 0, 0),
        (2, 1, "only", "string", 0, 0, 0),
        (2, 2, "a header", "string", 0, 0, 0),
        (4, 1, "nearly", "string", 19, 0, 0),
    ]
    assert_same_rows(intake.feed_schema_inference(spark, input_dir), expected)
    assert_same_rows(run_sql(input_dir, intake_sql.FEED_SCHEMA_INFERENCE), expected)


def test_folder_inference_uses_custom_match_threshold(lake, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "numbers.csv").write_text("\n".join(FILES[4]))
    inferred_df = infer_folder_schemas(lake, str(tmp_path / "drop"), share=0.9).drop(
        "file_path"
    )
    assert to_sorted_tuples(inferred_df) == [(1, "nearly", "bigint", 19, 0, 1)]


def test_reads_file_with_inferred_schema(spark):
    _, lines = make_deliveries(
        spark, (1, "a", NOON, FILES[1]), (2, "b", NOON, FILES[2])
    )
    typed_df = read_inferred(lines.where("delivery_id = 1"), "delivery_id")

    assert typed_df.columns == [
        "n",
        "n_1",
        "a, b",
        "column_4",
        "code",
        "day",
        "at",
        "nothing",
        "n_2",
    ]
    assert to_sorted_tuples(typed_df.drop("n_2").distinct()) == [
        (12, -1.5, True, "x", "17", date(2024, 2, 29), datetime(2022, 9, 1, 10), None),
        (None, 3.0, False, None, "017", None, datetime(2022, 9, 1, 10, 0, 59), None),
    ]
    with pytest.raises(ValueError, match="only one"):
        read_inferred(lines, "delivery_id")
    with pytest.raises(ValueError, match="share"):
        infer_columns(lines, "delivery_id", share=0)
