"""String expressions for names, lists and keyword search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, column

# Matches the separator between words, where a word is a maximal run of Unicode letters and digits.
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

_NORMALIZER = "com.ibm.icu.text.Normalizer"


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name, exactly as stored, separated by a space."""
    return F.concat(first, F.lit(" "), last)


def capitalize_first(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, including later words' initials."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def concat_sorted(text: ColumnOrName) -> Column:
    """Aggregate strings into a comma-separated string in code point order, without truncation."""
    return F.array_join(F.sort_array(F.collect_list(text)), ", ")


def split_on_commas(text: ColumnOrName) -> Column:
    """Split a string on commas without trimming. An empty string yields an empty array."""
    return F.when(column(text) == "", F.array()).otherwise(F.split(text, ","))


def count_matching_words(text: ColumnOrName, query: ColumnOrName) -> Column:
    """Count the words in `text` that match any word in `query`, ignoring case."""
    alternation = F.replace(_normalize_words(query), F.lit(" "), F.lit("|"))
    word_pattern = F.concat(F.lit(" (?! )(?:"), alternation, F.lit(")(?= )"))
    return F.regexp_count(
        F.concat(F.lit(" "), _normalize_words(text), F.lit(" ")), word_pattern
    )


def strip_accents(text: ColumnOrName) -> Column:
    """Apply NFD normalization and remove combining marks. Null becomes an empty string.

    Project the result with `select` before using it in other expressions. Spark has no built-in
    for this, so it calls the bundled ICU library through reflection.
    """
    non_null_text = F.coalesce(text, F.lit(""))
    decomposed = F.reflect(
        F.lit(_NORMALIZER), F.lit("decompose"), non_null_text, F.lit(False)
    )
    is_ascii = F.octet_length(non_null_text) == F.length(non_null_text)
    return F.when(is_ascii, non_null_text).otherwise(
        F.regexp_replace(decomposed, r"\p{M}+", "")
    )


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of consecutive letters and decimal digits."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def _normalize_words(text: ColumnOrName) -> Column:
    """Collapse word separators to single spaces, then trim and lowercase.

    Lowercasing comes last because it can expand a letter into a letter plus a combining mark.
    """
    return F.lower(F.trim(F.regexp_replace(text, WORD_SEPARATOR_PATTERN, " ")))
