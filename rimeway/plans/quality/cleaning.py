"""End-to-end cleaning job: apply corrections to stored readings and publish a validated table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.measures import FAULT_VALUE, is_finite
from rimeway.functions.names import station_key
from rimeway.operators.lookup import bloom_anti_join, join_lookup
from rimeway.operators.sequences import label_by_window, mark_points
from rimeway.operators.skew import flag_hot_keys
from rimeway.operators.versions import get_latest_updates
from rimeway.schemas import AIR, CONDITIONS, ROAD
from rimeway.sources.tables import publish, read_table
from rimeway.sources.workspace import checkpoint, unique_scratch_path

CLEAN = "clean"

# For each station and timestamp, keep the reading that sorts highest by these columns.
_DEDUP_ORDER = ("record_id", ROAD, AIR, "station_name", "station_location")
_DEDUP_KEYS = ["station_key", "date_time"]
_SPIKE_STEPS = 2


class CleanedReadings(NamedTuple):
    """The two outputs of the cleaning job."""

    clean: DataFrame
    quarantine: DataFrame


def classify_readings(
    conditions: DataFrame,
    updates: DataFrame,
    min_stuck_run: int = 6,
    spike_threshold: float = 10.0,
) -> DataFrame:
    """Apply corrections, then add ``station_key`` and ``verdict`` without altering other columns.

    Each reading gets the first matching verdict:

    - ``incomplete``: the station or timestamp is missing, or a temperature is not finite;
    - ``fault_value``: a sensor reported its fault code;
    - ``duplicate``: another reading with the same station and timestamp takes precedence;
    - ``stuck``: a temperature is in a run of at least ``min_stuck_run`` equal values;
    - ``spike``: a temperature is over ``spike_threshold`` degrees from its centered 5-point median;
    - ``clean``.

    The last three use the station's remaining readings in timestamp order, ignoring time gaps.
    """
    readings = _with_station_keys(_apply_updates(conditions, updates))
    has_keys = (F.col("station_key") != "") & F.col("date_time").isNotNull()
    is_complete = has_keys.eqNullSafe(True) & is_finite(ROAD) & is_finite(AIR)
    is_fault = (F.col(ROAD) == FAULT_VALUE) | (F.col(AIR) == FAULT_VALUE)
    verdict = F.when(is_complete, "fault_value").otherwise("incomplete")
    invalid = readings.filter(~is_complete | is_fault).withColumn("verdict", verdict)

    valid, hot_key_duplicates = _deduplicate_hot_keys(
        readings.filter(is_complete & ~is_fault)
    )
    duplicates = hot_key_duplicates.withColumn("verdict", F.lit("duplicate"))
    series = _classify_series(valid, min_stuck_run, spike_threshold)
    return invalid.unionByName(duplicates).unionByName(series)


def store_clean_readings(classified: DataFrame, output_dir: str) -> CleanedReadings:
    """Write ``output_dir/readings`` partitioned by status, so one commit replaces both outputs."""
    status = F.when(F.col("verdict") == CLEAN, CLEAN).otherwise("quarantined")
    stored = publish(
        classified.withColumn("status", status), output_dir, "readings", ["status"]
    )
    is_clean = F.col("status") == CLEAN
    return CleanedReadings(
        *(stored.filter(cond).drop("status") for cond in (is_clean, ~is_clean))
    )


def publish_clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean and quarantine outputs and read back every corrected reading's verdict."""
    output_dir = output_dir or unique_scratch_path(spark, "clean")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("conditions", "condition_updates")
    )
    clean, quarantine = store_clean_readings(classify_readings(*tables), output_dir)
    return clean.union(quarantine).select(
        *_DEDUP_KEYS, "record_id", ROAD, AIR, "verdict"
    )


def _apply_updates(conditions: DataFrame, updates: DataFrame) -> DataFrame:
    latest = checkpoint(
        get_latest_updates(updates, "record_id").select(*CONDITIONS.names)
    )
    updated_ids = latest.select("record_id")
    return bloom_anti_join(
        conditions.select(*CONDITIONS.names), updated_ids, ["record_id"]
    ).union(latest)


def _with_station_keys(readings: DataFrame) -> DataFrame:
    """Add ``station_key``, running the Python normalization once per distinct name, not per row."""
    station_names = readings.select("station_name").distinct()
    keys = station_names.withColumn("station_key", station_key("station_name"))
    return join_lookup(readings, keys, ["station_name"], "left")


def _deduplicate_hot_keys(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate keys too large for one task; return the remaining rows and the duplicates."""
    flagged = flag_hot_keys(readings, _DEDUP_KEYS, readings)
    is_hot = F.col("is_hot")
    regular_rows, hot_rows = (
        flagged.filter(cond).drop("is_hot") for cond in (~is_hot, is_hot)
    )
    max_per_key = hot_rows.groupBy(*_DEDUP_KEYS).agg(
        F.max(F.struct(*_DEDUP_ORDER)).alias("best")
    )
    deduplicated = checkpoint(
        max_per_key.select(*_DEDUP_KEYS, "best.*").select(*readings.columns)
    )
    return regular_rows.union(deduplicated), hot_rows.exceptAll(deduplicated)


def _classify_series(
    readings: DataFrame, min_stuck_run: int, spike_threshold: float
) -> DataFrame:
    """Add verdicts, building each station's series from the top-ranked reading per timestamp."""
    renames = {"station_key": "station_name", "station_name": "spelling"}
    renamed = readings.toDF(*[renames.get(name, name) for name in readings.columns])
    marked = mark_points(renamed, [renames.get(name, name) for name in _DEDUP_ORDER])

    radius = max(min_stuck_run - 1, _SPIKE_STEPS)

    def value_at(measure: str, offset: int) -> Column:
        return F.col("surroundings")[radius + offset][measure]

    def abs_diff(measure: str, offset: int) -> Column:
        return F.abs(value_at(measure, offset) - value_at(measure, 0))

    def is_stuck(measure: str) -> Column:
        def count_repeats(direction: int) -> Column:
            diffs = [
                abs_diff(measure, direction * offset)
                for offset in range(1, min_stuck_run)
            ]
            run_ends = [
                F.when(~diff.eqNullSafe(0), index) for index, diff in enumerate(diffs)
            ]
            return F.coalesce(*run_ends, F.lit(len(diffs)))

        return count_repeats(-1) + 1 + count_repeats(1) >= min_stuck_run

    def is_spike(measure: str) -> Column:
        window = [
            value_at(measure, offset)
            for offset in range(-_SPIKE_STEPS, _SPIKE_STEPS + 1)
        ]
        deviation = F.round(
            F.abs(value_at(measure, 0) - F.sort_array(F.array(*window))[_SPIKE_STEPS]),
            6,
        )
        # Checking the two adjacent values first avoids the sort for almost every reading.
        is_candidate = (
            F.greatest(abs_diff(measure, -1), abs_diff(measure, 1))
            > spike_threshold / 2
        )
        return (
            is_candidate
            & window[0].isNotNull()
            & window[-1].isNotNull()
            & (deviation > spike_threshold)
        )

    stuck, spike = (check(ROAD) | check(AIR) for check in (is_stuck, is_spike))
    verdict = F.when(stuck, "stuck").when(spike, "spike").otherwise(CLEAN)
    return label_by_window(marked, F.struct(ROAD, AIR), radius, verdict).select(
        *[F.col(renames.get(name, name)).alias(name) for name in readings.columns],
        F.coalesce("label", F.lit("duplicate")).alias("verdict"),
    )
