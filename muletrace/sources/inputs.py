"""Readers that load the input tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from muletrace import schemas
from muletrace.sources.literal import create_literal_df

# US dollars per currency unit, as of about September 2022. Used when no exchange rate table is provided.
DEFAULT_RATES = {
    "US Dollar": 1.0,
    "Euro": 1.0,
    "UK Pound": 1.15,
    "Swiss Franc": 1.03,
    "Yuan": 0.14,
    "Shekel": 0.29,
    "Rupee": 0.0125,
    "Ruble": 0.0165,
    "Yen": 0.007,
    "Bitcoin": 20000.0,
    "Canadian Dollar": 0.76,
    "Australian Dollar": 0.68,
    "Mexican Peso": 0.05,
    "Saudi Riyal": 0.266,
    "Brazil Real": 0.19,
}


def default_fx_rates(spark: SparkSession) -> DataFrame:
    """Return the built-in snapshot of exchange rates."""
    return create_literal_df(spark, DEFAULT_RATES.items(), schemas.FX_RATES)


@dataclass(frozen=True)
class InputTables:
    """Reader for input tables stored in ``folder`` as ``NAME.parquet``, each a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def transfers(self) -> DataFrame:
        """The typed feed as loaded, including duplicates, with each row's ingest date."""
        return self._read("transfers", schemas.TRANSFERS)

    @property
    def fx_rates(self) -> DataFrame:
        """Exchange rates in US dollars per unit of each currency."""
        return self._read("fx_rates", schemas.FX_RATES)

    @property
    def pattern_lines(self) -> DataFrame:
        """The numbered lines of the pattern file, which lists confirmed laundering attempts."""
        return self._read("pattern_lines", schemas.PATTERN_LINES)

    @property
    def feed_deliveries(self) -> DataFrame:
        """One row per delivered CSV file."""
        return self._read("feed_deliveries", schemas.FEED_DELIVERIES)

    @property
    def feed_lines(self) -> DataFrame:
        """The numbered lines of the delivered CSV files."""
        return self._read("feed_lines", schemas.FEED_LINES)

    @property
    def bronze_objects(self) -> DataFrame:
        """A listing of Bronze objects with their size and unparsed ingestion timestamp."""
        return self._read("bronze_objects", schemas.BRONZE_OBJECTS)
