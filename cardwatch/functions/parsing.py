"""Parsers that turn raw text columns into typed columns.

All are built-in Spark expressions, so they run inside whole-stage code
generation. Invalid input becomes null; nothing here raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Merchant sectors by inclusive range of the category code. Codes outside
#: every range (below 1000, 1800-1999, above 9999, non-integers) are "Other".
SECTOR_RANGES = [
    (1000, 1799, "Construction"),
    (2000, 3999, "Manufacturing / Transport"),
    (4000, 4999, "Transport / Utilities"),
    (5000, 5999, "Retail"),
    (6000, 6999, "Finance / Insurance"),
    (7000, 7999, "Hospitality / Entertainment"),
    (8000, 8999, "Professional Services / Health"),
    (9000, 9999, "Government / Public Services"),
]
OTHER_SECTOR = "Other"
#: Description given to a transaction whose category code is not catalogued.
UNKNOWN_DESCRIPTION = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_money(c) -> Column:
    """Money text such as ``$1,234.56`` to ``decimal(18,2)``.

    Drops ``$``, commas and every Unicode white space, then reads the rest as a
    finite decimal (an exponent is allowed), rounded half up to cents. Anything
    else, ``nan`` and ``inf`` included, is null. The sign is kept.
    """
    cleaned = F.regexp_replace(_col(c), r"(?U)[$,\s]", "")
    # Spark's decimal cast overflows on a zero with a large exponent ("0E40")
    zero = cleaned.rlike(r"^[+-]?(0+\.?0*|\.0+)[eE][+-]?[0-9]+$")
    return F.when(zero, F.lit(0).cast("decimal(18,2)")).otherwise(cleaned.try_cast("decimal(18,2)"))


_TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_timestamp(c) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` naming a real calendar time, else null."""
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_LAYOUT), c.try_cast("timestamp_ntz"))


_MONTH_YEAR = r"^(\d{1,2})/(\d{4})\z"


def parse_month_year(c) -> Column:
    """``M/YYYY`` or ``MM/YYYY`` with month 1-12 to the first of that month."""
    c = _col(c)
    month = F.regexp_extract(c, _MONTH_YEAR, 1).try_cast("int")
    year = F.regexp_extract(c, _MONTH_YEAR, 2).try_cast("int")
    ok = c.rlike(_MONTH_YEAR) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def parse_upper_yes_no(c) -> Column:
    """Upper-cased without trimming: ``YES`` is true, ``NO`` false, else null."""
    up = F.upper(_col(c))
    return F.when(up == "YES", True).when(up == "NO", False)


def parse_trimmed_yes_no(c) -> Column:
    """Trimmed, case kept: ``Yes`` is true, ``No`` false, else null."""
    t = unicode_trim(c)
    return F.when(t == "Yes", True).when(t == "No", False)


_NUMERIC_VARIANT = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_label_value(v) -> Column:
    """A fraud label held in a variant to a boolean.

    A boolean stays as it is; a number is true when non-zero; text is true when,
    trimmed and lower-cased, it reads yes, true or 1, and any other text is
    false. Null, arrays and objects give null.
    """
    v = _col(v)
    kind = F.schema_of_variant(v)
    text = F.lower(unicode_trim(F.try_variant_get(v, "$", "string")))
    number = F.try_variant_get(v, "$", "double")
    is_number = kind.isin(*_NUMERIC_VARIANT) | kind.startswith("DECIMAL")
    return (F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(is_number, number != 0)
            .when(kind == "STRING", text.isin("yes", "true", "1")))


def parse_id_text(c) -> Column:
    """An identifier written as a number or as text reading as one, truncated
    toward zero to ``bigint``; anything else is null."""
    return _col(c).try_cast("decimal(38,18)").try_cast("bigint")


_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_code_int(c) -> Column:
    """A category code read as a base-10 integer (``'0742'`` is 742), else null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("decimal(38,0)"))


def mcc_group(code, ranges=SECTOR_RANGES, other: str = OTHER_SECTOR) -> Column:
    """The merchant sector of a category code, by inclusive code range."""
    n = parse_code_int(code)
    expr = None
    for lo, hi, label in ranges:
        cond = n.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)


def parse_json(text, kind: str):
    """The JSON value in ``text`` as type ``kind``. Damaged text, and text after the
    value, are errors; null and blank text give null.

    The parser stops after the first value, so it gets the text as the first of two
    items of an array, the second being null: whatever else the text holds, a
    bracket that closes the array early included, then leaves other items than these.
    """
    text = F.col(text) if isinstance(text, str) else text
    array = F.when(text.rlike(r"\S"), F.concat(F.lit("["), text, F.lit(",null]")))
    items = F.from_json(array, f"array<{kind}>", {"mode": "FAILFAST"})
    only = F.transform(F.array(items), lambda found: F.when((F.size(found) == 2) & found[1].isNull(), found[0])
                       .when(found.isNotNull(), F.raise_error(F.lit("text after the JSON value")).cast(kind)))
    return only[0]


#: JSON text as strings and what lies between them, and the numbers that a parser would write otherwise.
_STRINGS_AND_REST = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++'
_FRACTION_OR_EXPONENT = r"-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)"


def has_rewritten_numbers(text: Column) -> Column:
    """Whether a JSON array or object may hold numbers with a fraction or an exponent.

    A number follows a bracket, colon or comma, so quoted ones such as ``"7.10"`` don't count."""
    return text.rlike(r"[\[:,]\s*+-?[0-9]++[.eE]")


def quote_numbers(text: Column) -> Column:
    """JSON text with its numbers that have a fraction or an exponent as strings, so that
    reading them as text gives them as written (``7.10`` rather than ``7.1``)."""
    parts = F.regexp_extract_all(text, F.lit(_STRINGS_AND_REST), F.lit(0))
    return F.array_join(F.transform(parts, lambda part: F.when(part.startswith('"'), part)
                                    .otherwise(F.regexp_replace(part, _FRACTION_OR_EXPONENT, '"$0"'))), "")
