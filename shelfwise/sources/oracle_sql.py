"""DuckDB SQL fragments that restate the ingest rules, for testing the Spark jobs.

The fragments are common table expressions over the landing tables, registered
in DuckDB as views named ``rating_lines``, ``book_lines`` and ``site_lines``.
They follow the written record rules literally (earliest landing per record
by ``landed_at`` then ``line_id``; byte arithmetic for the book key) rather
than the Spark formulation, so agreement between the two is a real check.
"""

from __future__ import annotations

# ASCII whitespace as a DuckDB string expression: space, tab, LF, CR, VT, FF.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

# RE2 character class for the same whitespace set.
_WS_RE = "[ \\t\\n\\r\\x0B\\f]"


def first_landing_records(table: str, name: str) -> str:
    """CTE ``name``: every non-header record of ``table``, earliest landing only."""
    return f"""{name} AS (
  SELECT line_id, file_name, line_no, landed_at, line FROM {table}
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) = 1
)"""


def isbn_key_sql(isbn: str) -> str:
    """Book key by per-byte arithmetic on the hex form of the UTF-8 bytes."""
    hexed = f"hex(encode({isbn}))"
    byte = (
        f"((instr('0123456789ABCDEF', substr({hexed}, 2 * i + 1, 1)) - 1) * 16"
        f" + instr('0123456789ABCDEF', substr({hexed}, 2 * i + 2, 1)) - 1)"
    )
    digit = f"CASE WHEN {byte} BETWEEN 48 AND 57 THEN chr(CAST({byte} AS INTEGER)) ELSE left(CAST({byte} AS VARCHAR), 1) END"
    digits = f"array_to_string(list_transform(range(0, least(length({hexed}) // 2, 9)), lambda i: {digit}), '')"
    return f"CASE WHEN length({isbn}) > 0 THEN CAST({digits} AS INTEGER) END"


def clean(expr: str, chars: str) -> str:
    """Delete each of ``chars`` (a SQL string literal body), then trim ASCII whitespace."""
    return f"trim(translate({expr}, '{chars}', ''), {WS})"


RATING_RECORDS = (
    first_landing_records("rating_lines", "rating_record_lines")
    + f""",
rating_fields AS (
  SELECT *, string_split(line, ';') AS f FROM rating_record_lines WHERE line_no <> 1
),
rating_clean AS (
  SELECT line_id, file_name, line_no, landed_at, line, len(f) AS n_fields,
         {clean("f[1]", '"')} AS user_txt,
         {clean("f[2]", '"' + "''")} AS isbn,
         {clean("f[3]", '",')} AS rating_txt
  FROM rating_fields
),
rating_records AS (
  SELECT *,
    CASE
      WHEN n_fields < 3 THEN 'too_few_fields'
      WHEN NOT regexp_full_match(user_txt, '[+-]?[0-9]+') OR TRY_CAST(user_txt AS INTEGER) IS NULL THEN 'bad_user'
      WHEN isbn = '' THEN 'empty_isbn'
      WHEN NOT regexp_full_match(rating_txt, '[+-]?[0-9]+')
           OR coalesce(TRY_CAST(rating_txt AS HUGEINT) NOT BETWEEN 0 AND 10, true) THEN 'bad_rating'
    END AS reason
  FROM rating_clean
),
ratings AS (
  SELECT line_id, file_name, line_no, landed_at,
         CAST(user_txt AS INTEGER) AS user_id, isbn,
         {isbn_key_sql("isbn")} AS item_id,
         CAST(rating_txt AS INTEGER) AS rating
  FROM rating_records WHERE reason IS NULL
)"""
)


def _first_field(text: str) -> tuple[str, str]:
    """(field, rest) of a ';'-line whose quoted fields end at the first later '";'."""
    quoted_close = f"regexp_matches({text}, '^\"(?s:.*?)\";')"
    quoted_field = f"regexp_extract({text}, '^(\"(?s:.*?)\");', 1)"
    plain_field = f"regexp_extract({text}, '^([^;]*);', 1)"
    field = (
        f"CASE WHEN {quoted_close} THEN {quoted_field}"
        f" WHEN starts_with({text}, '\"') THEN {text}"
        f" WHEN contains({text}, ';') THEN {plain_field}"
        f" ELSE {text} END"
    )
    rest = (
        f"CASE WHEN {quoted_close} THEN substr({text}, length({quoted_field}) + 2)"
        f" WHEN starts_with({text}, '\"') THEN NULL"
        f" WHEN contains({text}, ';') THEN substr({text}, length({plain_field}) + 2)"
        f" ELSE NULL END"
    )
    return field, rest


_F1, _REST1 = _first_field("line")
_F2, _ = _first_field("rest1")

CATALOG_RECORDS = (
    first_landing_records("book_lines", "book_record_lines")
    + f""",
book_first AS (
  SELECT *, {_F1} AS field1, {_REST1} AS rest1 FROM book_record_lines WHERE line_no <> 1
),
book_clean AS (
  SELECT line_id, file_name, line_no, landed_at, line, rest1 IS NOT NULL AS has_two,
         {clean("field1", '"' + "''")} AS isbn,
         CASE WHEN rest1 IS NOT NULL THEN {clean(_F2, '"')} END AS title
  FROM book_first
),
catalog_records AS (
  SELECT *,
    CASE WHEN NOT has_two THEN 'too_few_fields' WHEN isbn = '' THEN 'empty_isbn' END AS reason
  FROM book_clean
),
catalog AS (
  SELECT line_id, file_name, line_no, landed_at, isbn, {isbn_key_sql("isbn")} AS item_id, title
  FROM catalog_records WHERE reason IS NULL
)"""
)

_DECIMAL_RE = f"{_WS_RE}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+){_WS_RE}*"

LABELED_RECORDS = (
    first_landing_records("site_lines", "site_record_lines")
    + f""",
site_fields AS (
  SELECT *, string_split(line, ',') AS f FROM site_record_lines WHERE line_no <> 1
),
labeled_records AS (
  SELECT line_id, file_name, line_no, landed_at, line, f,
    CASE
      WHEN len(f) < 31 THEN 'too_few_fields'
      WHEN NOT list_bool_and(list_transform(f[1:30], lambda x: regexp_full_match(x, '{_DECIMAL_RE}'))) THEN 'bad_attribute'
      WHEN f[31] NOT IN ('-1', '1') THEN 'bad_class'
    END AS reason
  FROM site_fields
),
labeled AS (
  SELECT line_id AS row_id, file_name, line_no,
         list_transform(f[1:30], lambda x: CAST(trim(x, {WS}) AS DOUBLE)) AS features,
         CASE WHEN f[31] = '1' THEN 1.0 ELSE 0.0 END AS label
  FROM labeled_records WHERE reason IS NULL
)"""
)


def with_ctes(*ctes: str) -> str:
    """Join CTE fragments into one ``WITH`` clause."""
    return "WITH " + ",\n".join(ctes) + "\n"
