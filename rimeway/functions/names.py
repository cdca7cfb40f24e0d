"""Station name normalization for matching spelling variants of the same station."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rimeway.functions.columns import ColumnOrName


def station_key(name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, then trim and lowercase it.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """

    @F.pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip(" ").str.lower()

    return normalize(name)
