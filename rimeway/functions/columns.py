"""Column helpers that work with any data type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, including null flags because ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
