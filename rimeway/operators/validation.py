"""Row-level validation that tags each invalid row with a reject reason."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimeway.functions.measures import is_finite
from rimeway.functions.parsing import parse_accident_time
from rimeway.operators.projection import with_column_no_pushdown
from rimeway.schemas import ACCIDENTS, AIR, CONDITIONS, ROAD

MALFORMED_FIELD = "malformed_field"
NULL_MEASURE = "null_measure"
BAD_TIME = "bad_time"
ORPHAN_WEEKDAY = "weekday_without_readings"


@dataclass(frozen=True)
class Feed:
    """An input feed: its schema, raw CSV lines table and reject reason expression."""

    name: str
    schema: StructType
    lines_table: str
    fault: Callable[[], Column]


def _reading_reject_reason() -> Column:
    has_finite_temps = is_finite(ROAD) & is_finite(AIR)
    return F.when(~has_finite_temps, NULL_MEASURE).when(
        F.col("date_time").isNull(), BAD_TIME
    )


def _accident_reject_reason() -> Column:
    return F.when(parse_accident_time("date_text").isNull(), BAD_TIME)


CONDITION_FEED = Feed(
    "conditions", CONDITIONS, "condition_lines", _reading_reject_reason
)
ACCIDENT_FEED = Feed("accidents", ACCIDENTS, "accident_lines", _accident_reject_reason)
FEEDS = (CONDITION_FEED, ACCIDENT_FEED)


def add_reject_reason(df: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Add ``reject_reason``: null for a valid row, otherwise the first reason that applies.

    ``malformed_field`` applies only to rows parsed from CSV; ``null_measure`` and ``bad_time``
    apply to any source. With ``strict``, the first invalid row fails the job instead.
    """
    reason = feed.fault()
    if "malformed" in df.columns:
        reason = F.when(F.col("malformed"), MALFORMED_FIELD).otherwise(reason)
    validated = with_column_no_pushdown(df, "reject_reason", reason).drop("malformed")
    if not strict:
        return validated
    message = F.concat(F.lit(f"bad row in {feed.name}: "), "reject_reason")
    return validated.filter(
        F.assert_true(F.col("reject_reason").isNull(), message).isNull()
    )
