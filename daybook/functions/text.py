"""String normalization for names and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    octet_length,
    replace,
    upper,
    url_decode,
    when,
)

# The characters with Unicode's White_Space property. Spark's default trim removes only U+0020.
_ASCII_WHITE_SPACE = "\t\n\x0b\x0c\r "
WHITE_SPACE = _ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Trimming gets slower as the character set grows, so use a fast path for the common ASCII case.
    trim_chars = when(length(text) == octet_length(text), _ASCII_WHITE_SPACE).otherwise(
        WHITE_SPACE
    )
    return btrim(text, trim_chars)


def normalize(text: Column) -> Column:
    """Cast to string, trim whitespace and convert to uppercase. Nulls are preserved."""
    return upper(trim_whitespace(text.cast("string")))


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded file URI, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def quote_name(name: str) -> str:
    """Backtick-quote and escape a column name for safe use in SQL and ``col``."""
    return "`" + name.replace("`", "``") + "`"
