"""URL filtering with manual rules and an arbitrarily large blocklist in a Bloom filter cascade."""

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.llm.bloom_cascade import (
    BloomLevel,
    build_cascade,
    estimate_cascade_bytes,
    is_listed,
)
from rimeway.llm.rows import apply_sharded_index, pack_rows, unpack_rows
from rimeway.llm.words import ascii_lower
from rimeway.sources.workspace import checkpoint

# Enough for about 50 million blocklist keys.
MAX_CASCADE_BYTES = 256 * 1024 * 1024

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USER_OR_PORT_PATTERN = r"(?s)\A.*@|\.?(:\d*)?\z"


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed_as`` and ``verdict`` to rows with a ``url``.

    The longest matching rule takes precedence, and ties resolve to block. If no rule matches, a
    page is blocked if and only if a blocklist ``entry`` matches: ``bad.org`` matches a domain,
    ``bad.org/ads/`` a directory and ``bad.org/a.html`` a single page. Entries apply to all
    subdomains and ignore user info and port. ``listed_as`` is the longest matching entry.

    The host is parsed after the first ``://`` and ASCII-lowercased. URLs that are null or lack
    ``://`` get an empty host and path and are allowed. Null, empty and duplicate entries are
    ignored, and duplicate pages get the same verdict. Pages are never shuffled; a blocklist whose
    cascade would exceed ``max_cascade_bytes`` is sharded and applied in multiple passes. URL length
    is unlimited. Other columns are preserved unless they share a name with an output column. Empty
    input gives empty output.
    """
    parsed = pack_rows(pages).select("row", *_parse_host_and_path(F.col("row.url")))
    blocklist_keys = checkpoint(_build_blocklist_keys(blocklist))
    num_keys, max_labels, max_path_depth = blocklist_keys.agg(
        F.count("*"), F.zeroifnull(F.max("labels")), F.zeroifnull(F.max("folders"))
    ).first()

    lookup_keys = _build_lookup_keys(max_labels, max_path_depth)
    universe = parsed.select(F.explode(lookup_keys).alias("key"))
    universe_size = pages.count() * max_labels * (max_path_depth + 2)
    num_shards = math.ceil(
        estimate_cascade_bytes(num_keys, universe_size) / max_cascade_bytes
    )

    def match_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_keys = blocklist_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_shards)) == shard
        )
        cascade = build_cascade(shard_keys, universe, universe_size)
        broadcast_cascade = pages.sparkSession.sparkContext.broadcast(
            list(map(tuple, cascade))
        )

        @F.arrow_udf("string")
        def find_longest_match(
            candidates: pa.Array, previous_matches: pa.Array
        ) -> pa.Array:
            keys = candidates.flatten()
            matches = previous_matches.to_pylist()
            hits = is_listed(
                list(map(BloomLevel._make, broadcast_cascade.value)), keys.to_pylist()
            )
            row_indices = pc.list_parent_indices(candidates).filter(hits)
            for index, key in zip(
                row_indices.to_pylist(), keys.filter(hits).to_pylist()
            ):
                matches[index] = max(
                    matches[index] or "", key, key=lambda text: (len(text), text)
                )
            return pa.array(matches, pa.string())

        return df.withColumn("listed_as", find_longest_match(lookup_keys, "listed_as"))

    with_matches = apply_sharded_index(
        parsed.withColumn("listed_as", _null_string()), num_shards, match_shard
    )
    rule, rule_verdict = _match_longest_rule(rules)
    blocklist_verdict = F.when(F.col("listed_as").isNull(), "allow").otherwise("block")
    return unpack_rows(
        with_matches,
        host=F.col("host"),
        path=F.col("path"),
        rule=rule,
        listed_as=F.col("listed_as"),
        verdict=F.coalesce(rule_verdict, blocklist_verdict),
    )


def _parse_host_and_path(url: Column) -> list[Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _extract_domain() -> Column:
    return F.regexp_replace("host", _USER_OR_PORT_PATTERN, "")


def _build_blocklist_keys(blocklist: DataFrame) -> DataFrame:
    """Return each distinct entry as a ``key``, with its domain label count and path depth."""
    parsed = blocklist.select(
        *_parse_host_and_path(F.concat(F.lit("://"), F.trim("entry")))
    )
    keys = parsed.filter(_extract_domain() != "").select(
        F.concat(_extract_domain(), "path").alias("key"),
        F.size(F.split(_extract_domain(), r"\.")).alias("labels"),
        F.regexp_count("path", F.lit("/")).alias("folders"),
    )
    return keys.distinct()


def _build_lookup_keys(max_labels: int, max_path_depth: int) -> Column:
    """Build a URL's candidate keys, omitting those too deep to match any blocklist entry."""
    path, slash = F.col("path"), F.lit("/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.lit(max(max_path_depth, 1))),
        lambda depth: F.concat(
            F.call_function("substring_index", path, slash, depth), slash
        ),
    )
    candidate_paths = F.concat(
        F.array(F.lit(""), path), F.filter(prefixes, lambda x: path.startswith(x))
    )

    def build_domain_keys(domain: Column) -> Column:
        return F.transform(candidate_paths, lambda x: F.concat(domain, x))

    domains = [
        F.substring_index(_extract_domain(), ".", -depth)
        for depth in range(1, max(max_labels, 1) + 1)
    ]
    return F.array_distinct(F.concat(*map(build_domain_keys, domains)))


def _match_longest_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Return the text and verdict of the longest matching rule, or nulls if no rule matches."""
    names, verdicts = [], []
    for rule in sorted(
        rules, key=lambda x: (-len(x.host + x.path), x.verdict != "block", x)
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_matches = host_matches & F.col("path").startswith(rule.path)
        names.append(F.when(rule_matches, rule.host + rule.path))
        verdicts.append(F.when(rule_matches, rule.verdict))
    return F.coalesce(*names, _null_string()), F.coalesce(*verdicts, _null_string())


def _null_string() -> Column:
    return F.lit(None).cast("string")
