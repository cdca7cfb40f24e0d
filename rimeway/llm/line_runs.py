"""Store previously seen line hashes as sorted runs with tiered compaction."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rimeway.sources.paths import join_path, list_names
from rimeway.sources.tables import is_write_complete

_RUN_SCHEMA = "hash binary, owner bigint"
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)")


class SortedRun(NamedTuple):
    """A run of the hashes first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-buckets-{self.buckets}"


@dataclass(frozen=True)
class LineHashStore:
    """A directory of runs: Parquet tables of ``hash`` and ``owner``, bucketed and sorted by hash.

    Lookups never shuffle a stored run: the batch is partitioned into the same buckets and
    sort-merge joined against it. Every ``fan_in`` consecutive runs of one level are compacted into
    one run of the next level, so n batches leave O(log n) runs. Runs become visible only once
    fully written, so an interrupted job can replay its batches. Cleanup of superseded runs is left
    to the directory's retention policy.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fan_in: int = 3

    def add(self, batch_no: int, hashes: DataFrame) -> DataFrame:
        """Given a batch's distinct hashes, store and return those not seen in earlier batches.

        Batches are numbered consecutively from 0. Replaying a stored batch returns its existing
        run. A replay with a hash that is not in any run is rejected, because that line would have
        no owner.
        """
        live_runs = self.live_runs()
        next_batch_no = live_runs[-1].last + 1 if live_runs else 0
        if batch_no > next_batch_no or self.fan_in < 2:
            raise ValueError(
                f"batch {next_batch_no} is next, and compaction takes two runs or more"
            )
        batch_run = SortedRun(batch_no, batch_no, self.buckets)
        new_hashes = hashes.repartition(self.buckets, "hash")
        for run in live_runs:
            new_hashes = new_hashes.join(
                self.read(run).hint("merge"), "hash", "left_anti"
            )
        if batch_no == next_batch_no:
            self._write(batch_run, new_hashes)
        elif not new_hashes.isEmpty():
            raise ValueError(
                f"batch {batch_no} has gained lines; offer it as batch {next_batch_no}"
            )
        self._compact()
        return self.read(batch_run)

    def live_runs(self) -> list[SortedRun]:
        """Return the smallest set of complete runs that covers all batches, oldest first."""
        matches = filter(
            None, map(_RUN_NAME_PATTERN.fullmatch, list_names(self.spark, self.folder))
        )
        live_runs = []
        runs = (SortedRun(*map(int, match.groups())) for match in matches)
        for run in sorted(runs, key=lambda run: (run.first, -run.last)):
            is_contiguous = run.first == (live_runs[-1].last + 1 if live_runs else 0)
            if is_contiguous and is_write_complete(self.spark, self._path(run)):
                live_runs.append(run)
        return live_runs

    def read(self, run: SortedRun) -> DataFrame:
        """Read a run through the catalog so that Spark can use its bucketing."""
        with self._as_table(run) as table:
            return self.spark.table(table)

    def _compact(self) -> None:
        while len(latest_runs := self.live_runs()[-self.fan_in :]) == self.fan_in:
            if len({run.last - run.first for run in latest_runs}) > 1:
                return
            merged_hashes = self.spark.read.schema(_RUN_SCHEMA).parquet(
                *map(self._path, latest_runs)
            )
            compacted_run = SortedRun(
                latest_runs[0].first, latest_runs[-1].last, self.buckets
            )
            self._write(compacted_run, merged_hashes.repartition(self.buckets, "hash"))

    def _path(self, run: SortedRun) -> str:
        return join_path(self.folder, run.name)

    def _write(self, run: SortedRun, hashes: DataFrame) -> None:
        with self._as_table(run) as table:
            hashes.select("hash", "owner").write.insertInto(table, overwrite=True)

    @contextmanager
    def _as_table(self, run: SortedRun) -> Iterator[str]:
        """Temporarily register a run as an external table and yield the table name.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        location = re.sub(r"(['\\])", r"\\\1", self._path(run))
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            "OPTIONS ('mapreduce.fileoutputcommitter.marksuccessfuljobs' = 'true') "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
