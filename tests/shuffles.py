"""Helpers for collecting a job's shuffle metrics."""

from typing import NamedTuple

import pytest


class Shuffle(NamedTuple):
    """Metrics for one executed Exchange node. ``size`` is in uncompressed bytes."""

    columns: list[str]
    rows: int
    size: int


def collect_shuffles(spark, job):
    """Return shuffle metrics for ``job()``, including every DataFrame it checkpoints or writes."""
    dataframe_cls, shuffles = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget

    def record_shuffles(df):
        df.collect()
        shuffles.extend(_find_exchanges(df._jdf.queryExecution().executedPlan()))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(record_shuffles(df)),
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: original_write(record_shuffles(df))),
        )
        record_shuffles(job())
    return shuffles


def _find_exchanges(plan):
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "Exchange":
        metrics = [
            plan.metrics().apply(key).value()
            for key in ("shuffleRecordsWritten", "dataSize")
        ]
        yield Shuffle(list(plan.schema().fieldNames()), *metrics)
    elif node_name == "AdaptiveSparkPlan":
        yield from _find_exchanges(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _find_exchanges(plan.plan())
    for i in range(children.size()):
        yield from _find_exchanges(children.apply(i))
