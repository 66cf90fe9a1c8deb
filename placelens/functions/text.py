"""Column expressions over post text.

All of them are Spark built-ins (regular expressions, array and higher-order
functions), so they run inside the JVM and take part in whole-stage codegen
where Spark supports it.  Every function takes and returns a ``Column``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters above U+007F; deleted, not transliterated ('Café' -> 'Caf').
NON_ASCII = r"[^\x00-\x7F]"

LETTERS_AND_DIGITS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789")
WHITE_SPACE = frozenset(" \t\r\n")

# A link ends a term chunk; it reaches up to the next white space.
LINK = r"https?://[^ \t\r\n]*"
CHUNK_MARK = "|"


def ascii_only(c: Column) -> Column:
    """Delete every character above U+007F; NULL stays NULL."""
    return F.regexp_replace(c, NON_ASCII, "")


def ascii_lower(c: Column) -> Column:
    """ASCII-only text, lower-cased: the form every text metric reads."""
    return F.lower(ascii_only(c))


def _recode(ascii_text: Column, code: Callable[[str], str]) -> Column:
    """Put ``code(x)``, one character or '', in place of every character x.

    Replacing single characters takes a small part of the time that a pattern
    with many matches per post takes.
    """
    # Characters to delete come last: ``translate`` deletes those without a counterpart.
    changed = sorted(((code(x), x) for x in map(chr, range(128)) if code(x) != x), reverse=True)
    return F.translate(ascii_text, "".join(x for _, x in changed), "".join(y for y, _ in changed))


def _pairs(c: Column, pair: str) -> Column:
    """How often two given, different characters stand side by side."""
    return (F.length(c) - F.length(F.replace(c, F.lit(pair), F.lit(pair[0])))).cast("long")


def has_non_ascii(c: Column) -> Column:
    return F.coalesce(c.rlike(NON_ASCII), F.lit(False))


def text_length(c: Column) -> Column:
    """Length in characters after non-ASCII characters are deleted."""
    return F.length(ascii_only(c))


def words_only(text: Column) -> Column:
    """Lower-case a-z, 0-9 and white space only: the string words are counted on."""
    return _recode(ascii_only(text), lambda x: x.lower() if x.lower() in LETTERS_AND_DIGITS | WHITE_SPACE else "")


def word_count(text: Column) -> Column:
    """Number of a-z0-9 runs after every other non-space character is deleted."""
    return word_total(words_only(text)).cast("int")


def sentence_count(text: Column) -> Column:
    """Runs of . ! ? before white space or the end, in the ASCII form of the text, at least 1."""
    ends = _recode(ascii_only(text), lambda x: "." if x in "!?" else " " if x in WHITE_SPACE else x)
    return F.greatest(_pairs(F.concat(ends, F.lit(" ")), ". "), F.lit(1).cast("long"))


def _sounds(words: Column) -> Column:
    """A ``words_only`` string with 'a' for vowels that sound, 'b' for other letters and digits, and outer spaces.

    A final 'e' after a character other than a, e, i, o, u, y, l is silent and left out.
    """
    kinds = _recode(words, lambda x: " " if x in WHITE_SPACE else x if x in "ael" else "a" if x in "iouy" else "b")
    spoken = F.replace(F.concat(F.lit(" "), kinds, F.lit(" ")), F.lit("be "), F.lit("b "))
    return F.translate(spoken, "el", "ab")


def word_total(words: Column) -> Column:
    """W: the number of words in a ``words_only`` string."""
    sounds = _sounds(words)
    return _pairs(sounds, " a") + _pairs(sounds, " b")


def syllable_total(words: Column) -> Column:
    """Y: syllables summed over the words of a ``words_only`` string.

    A word's syllables are its runs of sounding vowels, and at least one, so Y
    is all such runs plus the number of words without any.
    """
    sounds = _sounds(words)
    runs = _pairs(sounds, " a") + _pairs(sounds, "ba")
    with_vowel = _pairs(F.replace(sounds, F.lit("b"), F.lit("")), " a")
    return runs + word_total(words) - with_vowel


def grade_from_counts(w: Column, s: Column, y: Column) -> Column:
    """Flesch-Kincaid grade in whole tenths from W words, S sentences, Y syllables.

    ``floor((39*W*W + 1180*Y*S - 1554*S*W) / (10*S*W))`` on long integers;
    NULL when W = 0.
    """
    num = F.lit(39) * w * w + F.lit(1180) * y * s - F.lit(1554) * s * w
    den = F.lit(10) * s * w
    return F.when(w > 0, F.floor(num / den).cast("long"))


def hashtags(lower_text: Column) -> Column:
    """Distinct tags of a post: tokens split at single spaces that start with '#'.

    The first character is dropped ('#' gives '', '##x' gives '#x'); tabs and
    newlines stay inside a token.  NULL text gives NULL.
    """
    tokens = F.split(lower_text, " ")
    tags = F.transform(F.filter(tokens, lambda t: t.startswith("#")),
                       lambda t: F.substring(t, 2, 1 << 30))
    return F.array_distinct(tags)


def run_starts(sorted_arr: Column) -> Column:
    """1-based positions where a new value starts in a sorted array.

    ``sorted_arr`` should be a column of an earlier projection: the lambda
    reads it once per element.
    """
    n = F.size(sorted_arr)
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == 1) | (F.element_at(sorted_arr, i) != F.element_at(sorted_arr, i - 1)))
    return F.when(n > 0, starts).otherwise(F.array().cast("array<int>"))


def run_lengths(sorted_arr: Column, starts: Column) -> Column:
    """``array<struct<item, freq>>``: each distinct value with its number of copies.

    Counting over a sorted array is O(n log n) per row, instead of a
    quadratic filter per distinct value, which matters for long documents.
    """
    n = F.size(sorted_arr)
    return F.transform(
        starts,
        lambda p, k: F.struct(
            F.element_at(sorted_arr, p).alias("item"),
            (F.coalesce(F.try_element_at(starts, k + 2), n + 1) - p).cast("long").alias("freq")))


def term_chunks(lower_text: Column, stop_pattern: str | None) -> Column:
    """Candidate phrase chunks of a post (RAKE-style).

    Links, apostrophes, every run of characters other than a-z, 0-9 and space,
    and every whole stop word split the text; chunks are trimmed, inner spaces
    collapsed and empty chunks dropped.  The clean-up runs once over the whole
    text rather than once per chunk.
    """
    t = F.regexp_replace(lower_text, LINK, CHUNK_MARK)
    t = _recode(t, lambda x: x if x == " " or x in LETTERS_AND_DIGITS else "" if x == "'" else CHUNK_MARK)
    if stop_pattern:
        t = F.regexp_replace(t, stop_pattern, CHUNK_MARK)
    # With single spaces only, at most one is left on either side of a mark.
    t = F.regexp_replace(t, " {2,}+", " ")
    t = F.replace(F.replace(t, F.lit(" |"), F.lit(CHUNK_MARK)), F.lit("| "), F.lit(CHUNK_MARK))
    t = F.btrim(t, F.lit(" |"))
    return F.filter(F.split(t, r"\|"), lambda c: c != "")


def _trie_pattern(words: list[str]) -> str:
    """An alternation of ``words`` factored by common prefixes.

    Java's regex engine tries alternatives one by one; factoring makes the
    match at a word start proportional to the word's length instead of the
    list's.
    """
    trie: dict = {}
    for w in words:
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        ends = "" in node
        branches = [re.escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if ends:
            return "(?:" + body + ")?"
        return body

    return emit(trie)


def stop_word_pattern(words: list[str]) -> str | None:
    """A regex that matches any of ``words`` as a whole a-z0-9 word."""
    clean = sorted({w for w in words if w and w.isascii() and w.isalnum() and w == w.lower()})
    if not clean:
        return None
    return r"(?<![a-z0-9])" + _trie_pattern(clean) + r"(?![a-z0-9])"
