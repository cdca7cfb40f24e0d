"""Projection helpers for expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown of downstream filters on it.

    Spark pushes a filter below a plain projection by inlining the expression, which re-evaluates
    it (e.g. re-parses the same text) for every reference. It doesn't do this for generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
