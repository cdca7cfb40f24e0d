"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERY_ORDER = ("batch_no", "update_id")


def has_id(key: str) -> Column:
    """Check that the ID is neither null nor empty, so an update can be matched to its record."""
    return F.col(key).isNotNull() & (F.col(key).cast("string") != "")


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str], order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return the latest row for each key, according to the ``order`` columns.

    Uses an aggregation rather than a ranking window, so each task shuffles only one row per key.
    """
    value_cols = [column for column in versions.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    deduplicated = versions.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
    return deduplicated.select(*versions.columns)


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each ID, dropping updates without an ID."""
    return get_latest_versions(updates.filter(has_id(key)), [key])
