"""The integer book key derived from a cleaned book code.

Over the UTF-8 bytes of the code, an ASCII digit stays, and any other byte
becomes the first decimal digit of its byte value (``'X'`` is 88, so ``8``).
The key is the integer of the first nine resulting digits: leading zeros and
the check character are lost, and distinct codes may share a key.

The mapping is one character per byte, so it is computed with a single
``translate`` over the Latin-1 view of the UTF-8 bytes, fully inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of leading digits kept in the key; nine digits always fit in 32 bits.
KEY_DIGITS = 9

# Every byte value except the ASCII digits, as Latin-1 characters, and the
# first decimal digit of each of those byte values, position for position.
_NON_DIGIT_BYTES = "".join(chr(b) for b in range(256) if not 48 <= b <= 57)
_FIRST_DECIMAL_DIGIT = "".join(str(b)[0] for b in range(256) if not 48 <= b <= 57)


def isbn_key(isbn: Column) -> Column:
    """Integer book key of a cleaned, non-empty book code; null for an empty code."""
    as_bytes = F.decode(F.encode(isbn, "UTF-8"), "ISO-8859-1")
    digits = F.translate(F.substring(as_bytes, 1, KEY_DIGITS), _NON_DIGIT_BYTES, _FIRST_DECIMAL_DIGIT)
    # Most codes start with digits only and need no translation.
    plain = F.substring(isbn, 1, KEY_DIGITS)
    return F.when(plain.rlike("^[0-9]+\\z"), plain.cast("int")).when(F.length(isbn) > 0, digits.cast("int"))


def _weighted(code: Column, weights: list[int], start: int = 1) -> Column:
    """Sum of the digits of ``code`` from place ``start``, each times its weight; X counts 10."""
    digit = lambda i: F.substring(code, start + i, 1)
    value = lambda i: F.when(digit(i) == "X", 10).otherwise(digit(i).try_cast("int"))
    return reduce(add, (value(i) * w for i, w in enumerate(weights)))


def is_isbn13(code: Column) -> Column:
    """Thirteen digits from 978 or 979 whose last one checks the others."""
    checked = _weighted(code, [1, 3] * 6 + [1]) % 10 == 0
    return code.rlike("^97[89][0-9]{10}$") & F.coalesce(checked, F.lit(False))


def book_code(isbn: Column) -> Column:
    """One spelling for the codes of a book: letters and digits in upper case, valid ten-digit codes in thirteen digits."""
    code = F.upper(F.regexp_replace(isbn, "[^A-Za-z0-9]", ""))
    short = code.rlike("^[0-9]{9}[0-9X]$") & F.coalesce(_weighted(code, list(range(10, 0, -1))) % 11 == 0, F.lit(False))
    # The prefix 978 adds 9 + 3 * 7 + 8 = 38; the next digit has weight 3.
    check = (10 - (38 + _weighted(code, [3, 1] * 4 + [3])) % 10) % 10
    return F.when(short, F.concat(F.lit("978"), F.substring(code, 1, 9), check.cast("string"))).otherwise(code)
