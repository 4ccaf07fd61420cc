"""Anti-money-laundering monitoring of bank transfers on Apache Spark."""

__version__ = "0.1.0"
