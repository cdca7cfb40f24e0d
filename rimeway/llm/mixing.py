"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source sampled at 1.3 times its size contributes each document once, plus a second copy with
probability 0.3. Independent Bernoulli sampling would miss the target by many documents. Pivotal
sampling instead takes two undecided documents at a time and randomly reallocates their expected
word counts (mass), preserving the total and each inclusion probability, so that one is fully
included or excluded. The other carries over to the next pair.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeway.llm.rows import document_key, pack_rows, tie_breaker, unpack_rows
from rimeway.operators.lookup import join_lookup
from rimeway.operators.numbering import with_running_totals
from rimeway.sources.workspace import checkpoint

# Weights keyed by source name, or a sequence assigned round-robin to sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_RESOLUTION = 2**53
_ROWS_PER_BLOCK = 2**16


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each
    source is capped at ``max_copies`` times its size, and any excess is redistributed to the
    others. Each source's word count ends up within half a document of its target. The plan depends
    on the rows and the ``seed``, not on row order or partitioning.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies``, and ``unit``, the join key used by ``apply_mixture``. Null or blank text has size 0
    and gets no copies. A null source is a separate source that sorts last, and sources missing
    from a weight mapping have weight 0. Rows with the same id, text and source share one plan row:
    ``rows`` is their count, and ``extra`` of them get one copy more than ``copies``. Texts are
    never truncated, ties in size are broken by id during sampling, other columns are ignored, and
    empty input produces an empty plan.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_copies) < 0 or fan_in < 2:
        raise ValueError(
            "a mixture needs weights, nothing negative, and a fan-in of 2 or more"
        )

    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    unit = F.struct(document_key(), F.struct("source").alias("origin"))
    doc_sizes = documents.select(unit.alias("unit"), word_count.alias("words"))
    unit_counts = checkpoint(
        doc_sizes.groupBy("unit", "words").agg(F.count("*").alias("rows"))
    )
    units = unit_counts.withColumn("origin", F.col("unit.origin"))

    words, rows = F.col("words"), F.col("rows")
    totals = [F.sum(words * rows).alias("source_size"), F.count("*").alias("units")]
    sources = _with_weights(units.groupBy("origin").agg(*totals), weights)
    units_with_targets = join_lookup(
        units, _with_targets(checkpoint(sources), budget, max_copies), ["origin"]
    )

    # Pool the probabilities of duplicate rows so that at most one of them is undecided.
    expected_copies = F.when(
        words > 0, F.col("target") / F.col("source_size") * rows
    ).otherwise(0.0)
    leaves = units_with_targets.withColumns(
        {
            "mass": (expected_copies - F.floor(expected_copies)) * words,
            "node": F.pmod(
                F.xxhash64(F.lit(seed), "unit"), F.ceil(F.col("units") / fan_in)
            ),
        }
    )
    # Round each source's last undecided document to the nearest whole copy.
    total_copies = F.floor(expected_copies) + (2 * F.col("mass") > words).cast("long")
    return _hierarchical_pivotal_sample(leaves, seed, fan_in).select(
        "unit.key.doc_id",
        "origin.source",
        words.alias("size"),
        "source_size",
        "target",
        F.floor(total_copies / rows).alias("copies"),
        "rows",
        (total_copies % rows).alias("extra"),
        "unit",
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as planned, preserving its columns and adding a one-based ``copy_no``.

    Among rows with the same id, text and source, extra copies are assigned deterministically.
    """
    origin = F.struct(F.col("row.source").alias("source"))
    unit = F.struct(document_key("row.doc_id", "row.text"), origin.alias("origin"))
    packed = pack_rows(documents).withColumn("unit", unit)
    selected = packed.join(
        plan.filter(F.col("copies") > 0).select("unit", "copies"), "unit"
    )
    mixed = selected.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
    )

    units_with_extras = plan.filter(F.col("extra") > 0).select(
        "unit", "copies", "rows", "extra"
    )
    if not units_with_extras.isEmpty():
        mixed = mixed.union(
            _assign_extra_copies(join_lookup(packed, units_with_extras, ["unit"]))
        )
    return unpack_rows(mixed, copy_no=F.col("copy_no"))


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, each with its own ``copies``."""
    block_start, rows = F.col("first"), F.col("rows")
    block_starts = F.explode(F.sequence(F.lit(0), rows - 1, F.lit(_ROWS_PER_BLOCK)))
    blocks = plan.withColumn("first", block_starts)
    # Only heavily duplicated rows span several blocks. Repartition the overflow to avoid skew.
    num_partitions = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    overflow_blocks = blocks.filter(block_start > 0).repartition(
        num_partitions, "unit", "first"
    )
    rebalanced = blocks.filter(block_start == 0).union(overflow_blocks)

    row_no = F.explode(
        F.sequence(block_start, F.least(block_start + _ROWS_PER_BLOCK, rows) - 1)
    )
    copies = F.col("copies") + (F.col("row_no") < F.col("extra")).cast("long")
    expanded = rebalanced.withColumn("row_no", row_no).withColumn("copies", copies)
    return expanded.drop("first", "row_no", "rows", "extra")


def _assign_extra_copies(duplicates: DataFrame) -> DataFrame:
    """Emit one more copy for ``extra`` of each unit's ``rows``, even if they span partitions."""
    with_row_ids = checkpoint(
        duplicates.withColumn("tie", F.monotonically_increasing_id())
    )
    sort_keys = [F.col("unit"), tie_breaker(), F.col("tie")]
    numbered = with_running_totals(with_row_ids, sort_keys, {"place": F.lit(1)})
    # Row numbers are consecutive within a unit, so each remainder occurs exactly once.
    selected = numbered.filter(F.col("place") % F.col("rows") < F.col("extra"))
    return selected.select("row", (F.col("copies") + 1).alias("copy_no"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered = with_running_totals(
        sources, [source.asc_nulls_last()], {"place": F.lit(1)}
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    ).drop("place")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight increase until the capped sources' excess is fully redistributed.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _hierarchical_pivotal_sample(
    leaves: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Round ``mass`` to either 0 or ``words`` for all but one document per source.

    Each tree node holds about ``fan_in`` documents from one source, regardless of the source's
    size. It resolves all but one of them and passes the undecided document to its parent.
    """
    resolved = []
    pending = leaves.withColumn("is_open", F.lit(True))
    for level in count(1):
        draw = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(level), "unit"), F.lit(_RANDOM_RESOLUTION)
            )
            / _RANDOM_RESOLUTION
        )
        with_draws = pending.withColumn("draw", draw)
        sampled = checkpoint(
            with_draws.groupBy("origin", "node").applyInArrow(
                _pivotal_sample_node, with_draws.schema
            )
        )

        has_parent = F.col("is_open") & (F.col("units") > fan_in**level)
        resolved.append(sampled.filter(~has_parent))
        pending = sampled.filter(has_parent).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, resolved)


def _pivotal_sample_node(node: pa.Table) -> pa.Table:
    """Run pivotal sampling within one node.

    Documents are processed largest first, so the one left undecided tends to be small.
    """
    sort_columns = (
        pa.table({"words": node["words"], "unit": node["unit"]}).flatten().flatten()
    )
    sort_keys = [(name, "descending") for name in sort_columns.column_names]
    node = node.take(pc.sort_indices(sort_columns, sort_keys))
    words, mass, draws = (node[name].to_pylist() for name in ("words", "mass", "draw"))

    pivot = 0
    for i in range(1, len(words)):
        pair_mass = mass[pivot] + mass[i]
        min_mass = max(0.0, pair_mass - words[i])
        max_mass = min(pair_mass, words[pivot])
        pivot_receives = draws[i] * (max_mass - min_mass) < mass[pivot] - min_mass
        receiver, donor = (pivot, i) if pivot_receives else (i, pivot)
        mass[receiver] = min(pair_mass, float(words[receiver]))
        mass[donor] = pair_mass - mass[receiver]
        pivot = donor if pair_mass >= words[receiver] else receiver

    columns = {name: node[name] for name in node.column_names}
    is_undecided = [index == pivot for index in range(len(words))]
    return pa.table(columns | {"mass": mass, "is_open": is_undecided}, node.schema)
