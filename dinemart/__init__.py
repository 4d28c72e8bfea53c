"""A Spark data mart of diners, restaurants and visits: feed ingestion, maintenance, reports and models."""

__version__ = "0.1.0"
