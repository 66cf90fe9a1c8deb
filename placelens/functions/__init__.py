"""Column expressions shared by the operators."""

from placelens.functions.links import first_url, is_whole_host, url_host
from placelens.functions.places import is_city, place_key, region_code, state_code
from placelens.functions.text import (
    ascii_lower,
    ascii_only,
    grade_from_counts,
    has_non_ascii,
    hashtags,
    stop_word_pattern,
    term_chunks,
    run_lengths,
    run_starts,
    sentence_count,
    syllable_total,
    text_length,
    word_count,
    word_total,
    words_only,
)

__all__ = [
    "ascii_lower", "ascii_only", "first_url", "grade_from_counts",
    "has_non_ascii", "hashtags", "is_city", "is_whole_host", "place_key",
    "region_code", "state_code", "run_lengths", "run_starts", "stop_word_pattern", "term_chunks",
    "sentence_count", "syllable_total", "text_length", "url_host", "word_count",
    "word_total", "words_only",
]
