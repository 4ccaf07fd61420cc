"""Token counts from a model's tokenizer, for data mixing and sequence packing. Requires the ``tokenizers`` package."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers import Tokenizer


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Count the tokens in ``text`` without truncation, returning 0 for null.

    The tokenizer's JSON file is read on the driver and shipped to executors in the UDF closure.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            yield pa.array(
                [
                    len(tokenizer.encode(value.as_py(), add_special_tokens=False))
                    for value in texts
                ],
                pa.int64(),
            )

    return count_tokens(coalesce(text, lit("")))
