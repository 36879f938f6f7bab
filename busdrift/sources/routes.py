"""Fetched pages of the route timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busdrift.sources import schemas


def read_route_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read route pages (Parquet) with the explicit schema."""
    return spark.read.schema(schemas.ROUTE_PAGES).parquet(path)
