"""Text expressions: word splitting, parity and record formatting.

Case mapping uses Spark's built-in ``upper`` and ``lower``, which apply the
Unicode default full mappings with no language tailoring (``ß`` to ``SS``,
``ﬁ`` to ``FI``, final sigma to ``ς``, ``İ`` to ``i`` plus U+0307).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore.
ASCII_WORD = r"\w+"
# Starts with a non-word character and contains a word character.
LEADING_SEPARATOR = r"^\W+\w"
# A word is a maximal run of Unicode letters, marks, numbers or underscore.
UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(value) -> Column:
    """Split text into words the way a ``split`` on runs of non-word characters does.

    Words are the maximal runs of ``[A-Za-z0-9_]`` in order, with two edge
    rules: an empty string gives one empty word, and a string that starts with
    a separator and contains a word gets an empty first word.  Other strings
    without word characters give no words; null gives null (no rows once
    exploded).
    """
    v = _col(value)
    words = F.regexp_extract_all(v, F.lit(ASCII_WORD), 0)
    return (F.when(v == "", F.array(F.lit("")))
            .when(v.rlike(LEADING_SEPARATOR), F.array_prepend(words, F.lit("")))
            .otherwise(words))


def unicode_words(value) -> Column:
    """Words as maximal runs of Unicode letters, marks, numbers and underscore."""
    return F.regexp_extract_all(_col(value), F.lit(UNICODE_WORD), 0)


def first_word(value) -> Column:
    """The first word of :func:`split_words`, or null when there is none.

    Computed with anchored matches instead of extracting every word: the
    empty string and a leading separator before a word both give the empty
    word; a value starting with a word character gives its first run.
    """
    v = _col(value)
    return (F.when(v == "", F.lit(""))
            .when(v.rlike(LEADING_SEPARATOR), F.lit(""))
            .when(v.rlike(r"^\w"), F.regexp_extract(v, r"^\w+", 0)))


def signed_parity(key) -> Column:
    """Remainder of the key by 2 with the key's sign: 0, 1 or -1.

    A null key counts as 0 (even), matching an unboxed null integer.
    """
    return F.coalesce(_col(key), F.lit(0)) % 2


def format_line(key, value, separator: str = ": ") -> Column:
    """``key: value`` with nulls written as the text ``null``."""
    def txt(c):
        return F.coalesce(_col(c).cast("string"), F.lit("null"))
    return F.concat(txt(key), F.lit(separator), txt(value))
