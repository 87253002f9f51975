"""Column expressions for cleaning delimited text fields.

All helpers return JVM-side expressions, so parsing stays inside whole-stage
code generation instead of a Python worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as Python's str.strip() sees it: space, tab, LF, CR, VT, FF.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# Java-regex character class for the same set.
_WS_CLASS = "[ \\t\\n\\r\\x0B\\f]"

# An optional sign followed by ASCII digits only. (\z is the very end; $ would allow a final line separator.)
INTEGER_TEXT = "^[+-]?[0-9]+\\z"

# A plain decimal number with optional surrounding ASCII whitespace:
# '1', ' -1', '1.0', '.5', '2.' are numbers; '?', '', '1e3' and '1,0' are not.
DECIMAL_TEXT = f"^{_WS_CLASS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+){_WS_CLASS}*\\z"


def ascii_trim(col: Column) -> Column:
    """Strip leading and trailing ASCII whitespace (``trim`` removes spaces only)."""
    return F.btrim(col, F.lit(ASCII_WHITESPACE))


def delete_chars(col: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``.

    Replacing one character after the other works on bytes; ``translate`` looks up every character of the text.
    """
    return reduce(lambda text, char: F.replace(text, F.lit(char), F.lit("")), chars, col)


def clean_field(col: Column, chars: str) -> Column:
    """Delete ``chars`` from a raw field, then strip ASCII whitespace."""
    return ascii_trim(delete_chars(col, chars))


def is_integer_text(col: Column) -> Column:
    """True when the text is an optional sign plus ASCII digits."""
    return F.coalesce(col.rlike(INTEGER_TEXT), F.lit(False))


def is_decimal_text(col: Column) -> Column:
    """True when the text is a plain decimal number, whitespace allowed around it."""
    return F.coalesce(col.rlike(DECIMAL_TEXT), F.lit(False))


def _substr_from(col: Column, pos: Column) -> Column:
    return F.call_function("substr", col, pos)


def _substr(col: Column, pos: Column | int, length: Column) -> Column:
    return F.call_function("substr", col, F.lit(pos) if isinstance(pos, int) else pos, length)


def leading_field(text: Column) -> tuple[Column, Column]:
    """Split off the first field of a ';'-separated line that honours quotes.

    A field that starts with '"' ends at the first later '"' directly followed
    by ';'; when there is none it runs to the end of the line, and any ';'
    inside it belongs to the field. Other fields end at the next ';'.

    Returns ``(field, rest)``: the raw field text, and the text after its
    separator, or null when the field was the last one on the line.
    """
    quoted = text.startswith('"')
    close = F.locate('";', text, 2)
    semi = F.locate(";", text, 1)
    field = (
        F.when(quoted & (close > 0), _substr(text, 1, close))
        .when(quoted, text)
        .when(semi > 0, _substr(text, 1, semi - 1))
        .otherwise(text)
    )
    rest = (
        F.when(quoted & (close > 0), _substr_from(text, close + 2))
        .when(quoted, F.lit(None).cast("string"))
        .when(semi > 0, _substr_from(text, semi + 1))
        .otherwise(F.lit(None).cast("string"))
    )
    return field, rest
