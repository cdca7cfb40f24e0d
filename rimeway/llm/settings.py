"""Production settings shared by the jobs and the corpus pipeline."""

from rimeway.llm.url_filter import Rule

# Weights are assigned round-robin. The budget is 1.5x the corpus, with each source capped at 2x.
MIXTURE_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}

NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "max_distance": 3}

LINE_DEDUP_OPTIONS = {"min_chars": 20, "min_documents": 3}

# A passage is contaminated if at most one word in five differs from a benchmark item or from part
# of one, such as the text that remains after line deduplication.
DECONTAMINATION_OPTIONS = {
    "max_error_rate": 0.2,
    "long_line_chars": LINE_DEDUP_OPTIONS["min_chars"],
}

MIN_LANGUAGE_SCORE = 0.5

TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Tracking, adult, gambling, pharmacy and spam sites.
BLOCKED_DOMAINS = (
    "ads-track.example.com",
    "ads-track.example.net",
    "ads-track.example.org",
    "adult-x.example.com",
    "adult-x.example.net",
    "adult-x.example.org",
    "casino-win.example.com",
    "casino-win.example.net",
    "casino-win.example.org",
    "cheap-pills.example.com",
    "cheap-pills.example.net",
    "cheap-pills.example.org",
    "free-bets.example.com",
    "free-bets.example.net",
    "free-bets.example.org",
    "spam-farm.example.com",
    "spam-farm.example.net",
    "spam-farm.example.org",
)
