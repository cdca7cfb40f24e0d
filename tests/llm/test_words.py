import regex
from hypothesis import given
from hypothesis import strategies as st

from rimeway.llm.words import letter_runs, word_spans, tokenize_words

TEXTS = st.text(st.characters(codec="utf-8", max_codepoint=0x3FFFF)) | st.text(
    "İΣa1 漢か-e\u0301😀𐌰"
)
UNSPACED_SCRIPT_PATTERN = r"[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}]]"
WORD_PATTERN = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--{UNSPACED_SCRIPT_PATTERN}]+|{UNSPACED_SCRIPT_PATTERN}"
)


@given(TEXTS)
def test_words_and_spans_match_reference_regex(text):
    assert tokenize_words(text) == WORD_PATTERN.findall(text.lower())
    assert word_spans(text).tolist() == [
        list(match.span()) for match in WORD_PATTERN.finditer(text)
    ]
    assert len(word_spans(text)) == len(tokenize_words(text))


@given(TEXTS)
def test_letter_runs_are_empty_iff_text_has_no_letters(text):
    assert bool(letter_runs(text)) == bool(regex.search(r"\p{L}", text))


def test_long_letter_run_is_chunked_without_truncation():
    assert letter_runs("Ab1" + "c" * 130) == ["ab", "c" * 64, "c" * 64, "cc"]
