"""Column expressions shared by the ingest jobs and the operators."""

from shelfwise.functions.isbn import isbn_key
from shelfwise.functions.text import (
    ascii_trim,
    clean_field,
    delete_chars,
    is_decimal_text,
    is_integer_text,
    leading_field,
)

__all__ = [
    "ascii_trim",
    "clean_field",
    "delete_chars",
    "is_decimal_text",
    "is_integer_text",
    "isbn_key",
    "leading_field",
]
