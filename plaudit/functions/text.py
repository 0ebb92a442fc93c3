"""Clean and tokenize review text. All expressions run in the JVM and propagate nulls."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each English contraction suffix (the part after the apostrophe) to its expansion.
CONTRACTIONS = {
    "d": "would",
    "t": "not",
    "re": "are",
    "s": "is",
    "ll": "will",
    "ve": "have",
    "m": "am",
}

ELLIPSIS = "..."


def expand_contractions(
    text: Column | str, rules: Mapping[str, str] = CONTRACTIONS
) -> Column:
    """Replace an ASCII apostrophe and its contraction suffix with a space and the full word.

    The rules match anywhere in lowercase text, so ``won't`` becomes ``won not`` and ``'the`` becomes
    ``nothe``. The text is split on apostrophes once instead of being scanned once per rule.
    """

    def expand_segment(segment: Column, index: Column) -> Column:
        expanded = F.when(index == 0, segment)
        for suffix, word in rules.items():
            expanded = expanded.when(
                segment.startswith(suffix),
                F.overlay(segment, F.lit(f" {word}"), 1, len(suffix)),
            )
        return expanded.otherwise(F.concat(F.lit("'"), segment))

    return F.array_join(F.transform(F.split(text, "'"), expand_segment), "")


def replace_non_letters(text: Column | str) -> Column:
    """Replace each run of characters other than ASCII letters with a single space."""
    return F.regexp_replace(text, "[^A-Za-z]+", " ")


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of spaces with a single space, without trimming."""
    return F.regexp_replace(text, " +", " ")


def normalize_text(
    text: Column | str, rules: Mapping[str, str] = CONTRACTIONS
) -> Column:
    """Lowercase the text, expand contractions and keep only letters and single spaces."""
    return replace_non_letters(expand_contractions(F.lower(text), rules))


def tokenize(text: Column | str, pattern: str = r"\W") -> Column:
    """Lowercase the text, split it on ``pattern`` and drop empty tokens."""
    return F.array_remove(F.split(F.lower(text), pattern), "")


def extract_raw_words(text: Column | str) -> Column:
    """Extract ``[a-z]+`` tokens from the lowercased text, as input for a word-vector encoder."""
    return _extract_words(F.lower(text))


def extract_clean_words(
    text: Column | str, rules: Mapping[str, str] = CONTRACTIONS
) -> Column:
    """Return the same tokens as ``tokenize(normalize_text(text))``, using one regex instead of two."""
    return _extract_words(expand_contractions(F.lower(text), rules))


def _extract_words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit("[a-z]+"), 0)


def remove_stop_words(
    column_name: str, stop_words: Iterable[str], allowlist: Iterable[str] = ()
) -> Column:
    """Remove stop words, except those in ``allowlist``, from a column of lowercase word arrays.

    Order and duplicates are preserved. The list is passed to Spark as one SQL string, because
    ``Column.isin`` would make several JVM calls per word.
    """
    words_to_remove = {word.lower() for word in stop_words} - {
        word.lower() for word in allowlist
    }
    if not words_to_remove:
        return F.col(column_name)
    literals = ", ".join(_sql_literal(word) for word in sorted(words_to_remove))
    return F.expr(f"filter(`{column_name}`, word -> word NOT IN ({literals}))")


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def add_bigrams(tokens: Column | str) -> Column:
    """Append bigrams to the tokens, so that a phrase such as ``not good`` becomes a separate term."""
    n_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda left, right: F.concat_ws(" ", left, right),
    )
    return F.concat(tokens, bigrams)


def truncate_text(text: Column, width: int) -> Column:
    """Limit the text to ``width`` characters for display, ending with an ellipsis if truncated."""
    prefix = F.substring(text, 1, width - len(ELLIPSIS))
    return F.when(F.length(text) > width, F.concat(prefix, F.lit(ELLIPSIS))).otherwise(
        text
    )
