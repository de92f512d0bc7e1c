"""Column expressions for the whitespace tokenization shared by the operators."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java, \S matches anything except space and ASCII 9 to 13, consistent with `bytes.split`.
WORD_PATTERN = r"\S+"
_OTHER_WHITESPACE = "\t\v\f\r"


def words(text: Column) -> Column:
    """Extract all words in order, including duplicates. A null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_words(line: Column) -> Column:
    """Split a text without line feeds into words. This is faster than matching `WORD_PATTERN`."""
    return F.array_remove(_split_on_whitespace(line), "")


def distinct_words(line: Column) -> Column:
    """Return the distinct words of a text without line feeds."""
    return F.array_distinct(split_words(line))


def distinct_word_hashes(line: Column) -> Column:
    """Return the 64-bit hashes of `distinct_words`. Integers deduplicate faster than strings."""
    hashes = F.transform(_split_on_whitespace(line), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(words(text)).cast("long")


def _split_on_whitespace(line: Column) -> Column:
    # `contains` is cheaper than `replace`, and few lines contain any of these characters.
    has_other_whitespace = reduce(
        or_, (line.contains(character) for character in _OTHER_WHITESPACE)
    )
    normalized = line
    for character in _OTHER_WHITESPACE:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return F.split(F.when(has_other_whitespace, normalized).otherwise(line), " ")
