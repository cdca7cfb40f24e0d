import pytest

from rimeway.llm.bloom_cascade import build_cascade, estimate_cascade_bytes, is_listed
from rimeway.llm.jobs import url_verdicts
from rimeway.llm.settings import URL_RULES
from rimeway.llm.url_filter import Rule, classify_urls
from rimeway.sources.tables import literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_job_matches_sql,
    add_conflicting_columns,
)

LONG_PATH = "/x" * 200_000
BLOCKLIST_ENTRIES = [
    "Bad.org",
    "bad.org",
    "ok.org/ads/",
    "ok.org/one.html",
    "b.example.net",
    None,
    "",
]

# Synthetic URLs mapped to their expected (host, path, rule, blocklist entry, verdict).
CASES = {
    None: ("", "", None, None, "allow"),
    "": ("", "", None, None, "allow"),
    "bad.org/x": ("", "", None, None, "allow"),
    "HTTP://WWW.Bad.ORG/A?b#c": ("www.bad.org", "/A", None, "bad.org", "block"),
    "http://me@bad.org.:80": ("me@bad.org.:80", "", None, "bad.org", "block"),
    "http://notbad.org/": ("notbad.org", "/", None, None, "allow"),
    "http://É.com#/de/": ("É.com", "", None, None, "allow"),
    "http://a.com?u=http://bad.org/": ("a.com", "", None, None, "allow"),
    "http://m.ok.org/ads/1/2": ("m.ok.org", "/ads/1/2", None, "ok.org/ads/", "block"),
    "http://ok.org/ads": ("ok.org", "/ads", None, None, "allow"),
    "http://ok.org/one.html?x": (
        "ok.org",
        "/one.html",
        None,
        "ok.org/one.html",
        "block",
    ),
    "http://bad.org/fr/1": ("bad.org", "/fr/1", "org/fr/", "bad.org", "allow"),
    "http://a.net": ("a.net", "", None, None, "allow"),
    "http://net/\n": ("net", "/\n", "net/", None, "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", None, "block"),
    "http://a.example.net/en/": (
        "a.example.net",
        "/en/",
        "example.net/en/",
        None,
        "allow",
    ),
    "http://example.com/DE/": ("example.com", "/DE/", None, None, "allow"),
    f"http://ok.org{LONG_PATH}": ("ok.org", LONG_PATH, None, None, "allow"),
}


def create_single_column_df(spark, column_name, values):
    return literal_table(spark, [[value] for value in values], f"{column_name} string")


def test_cascade_is_exact_on_universe_and_within_size_estimate(spark):
    universe = [f"site{n}.org" for n in range(40_000)]
    blocklist = {*universe[::20], "never-visited.org"}
    levels = build_cascade(
        create_single_column_df(spark, "key", blocklist),
        create_single_column_df(spark, "key", universe * 2),
        len(universe),
    )
    assert len(levels) >= 3
    assert is_listed(levels, universe).tolist() == [
        key in blocklist for key in universe
    ]
    assert is_listed(levels[:1], universe).sum() > len(blocklist)
    assert sum(level.words.nbytes for level in levels) < estimate_cascade_bytes(
        len(blocklist), len(universe)
    )


@pytest.mark.parametrize("max_cascade_bytes", [10**6, 5])
def test_rules_take_precedence_over_blocklist(spark, max_cascade_bytes):
    pages_df = add_conflicting_columns(
        create_single_column_df(spark, "url", [*CASES, *CASES]), "verdict", "host"
    )
    classified_df = classify_urls(
        pages_df,
        create_single_column_df(spark, "entry", BLOCKLIST_ENTRIES),
        URL_RULES,
        max_cascade_bytes,
    )
    rows = classified_df.collect()
    assert len(rows) == 2 * len(CASES)
    for row in rows:
        assert (row.host, row.path, row.rule, row.listed_as, row.verdict) == CASES[
            row.url
        ]
    assert_conflicting_columns_preserved(rows)


def test_block_rule_wins_tie_with_empty_blocklist(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/ab")]
    pages_df = create_single_column_df(spark, "url", ["http://a.org/abc"])
    [row] = classify_urls(
        pages_df, create_single_column_df(spark, "entry", []), rules
    ).collect()
    assert (row.rule, row.verdict) == ("org/ab", "block")


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            create_single_column_df(spark, "url", []),
            create_single_column_df(spark, "entry", BLOCKLIST_ENTRIES),
        ).count()
        == 0
    )


def test_job_matches_sql_without_join_or_shuffle(spark, sample_dir, capsys):
    assert_job_matches_sql(spark, url_verdicts, sample_dir)
    url_verdicts(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan
