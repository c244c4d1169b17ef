"""Text normalization for matching spelling variants of the same phrase."""

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove combining accents, so ñ becomes n."""

    # Spark has no built-in Unicode normalization. The UDF is nested so that it is serialized by
    # value and executors do not need this package installed.
    @arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    non_ascii_text = when(octet_length(text) != length(text), text)
    return coalesce(
        regexp_replace(decompose(non_ascii_text), r"[\x{0300}-\x{036F}]", ""), text
    )


def normalize_wording(text: Column) -> Column:
    """Strip accents, lowercase ASCII and normalize whitespace. Empty results become null."""
    normalized = regexp_replace(ascii_lower(strip_accents(text)), r"[ \t\r\n]+", " ")
    return nullif(trim(normalized), lit(""))


def plain_words(text: Column) -> Column:
    """Reduce text to unaccented, ASCII-lowercased words separated by single spaces.

    Null input returns an empty string.
    """
    letters = regexp_replace(ascii_lower(strip_accents(text)), r"\P{L}+", " ")
    return coalesce(trim(letters), lit(""))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the space-padded text.

    A typo changes only a few trigrams, which makes them suitable for fuzzy matching.
    """
    padded = concat(lit(" "), text, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))"), 1))
