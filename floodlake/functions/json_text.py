"""Strict JSON tests and the standard repairs for hand-written metadata documents.

All functions return Spark ``Column`` expressions, so parsing and repair run inside the
JVM.  ``try_parse_json`` is strict about syntax (no comments, trailing commas, NaN or
leading zeros) but accepts trailing text after the first value; wrapping the text once
in ``[...]`` and once in ``{"k": ...}`` rejects every trailing-text case, because no
suffix can close both wrappers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
CURLY_TO_STRAIGHT = ("“”‘’", "\"\"''")
# What may follow a value inside an object or array; white space before it is allowed.
CLOSER = r"(?=\s*[}\]])"
AFTER_VALUE = r"(?=\s*[,}\]])"


def without_comments(text: Column) -> Column:
    """The text without ``/* */`` comments, then without ``//`` comments.

    A ``//`` counts only at a line's start or after a comma or opening brace, so that
    links inside strings stay.
    """
    blocks = F.regexp_replace(text, r"/\*[^*]*+(?:\*(?!/)[^*]*+)*+\*/", "")
    return F.regexp_replace(blocks, r"(?mdU)(^|[,{]\s*)//.*", "$1")


def without_last_commas(text: Column) -> Column:
    """The text without commas that no further member follows."""
    return F.regexp_replace(text, f"(?U),{CLOSER}", "")


def quoted_huc_numbers(text: Column, most_digits: int) -> Column:
    """Watershed codes written as bare numbers with a leading zero, as strings."""
    return F.regexp_replace(text, rf'(?U)("HUC\d{{1,{most_digits}}}"\s*:\s*)(0\d+){AFTER_VALUE}', '$1"$2"')


def repaired(text: Column) -> Column:
    """The text of a hand-written document after the standard repairs, in their fixed order."""
    marked = F.ltrim(text, F.lit(BYTE_ORDER_MARK))
    members = F.translate(without_last_commas(without_comments(marked)), *CURLY_TO_STRAIGHT)
    return F.regexp_replace(quoted_huc_numbers(members, 2), r"(?<!\w)(?:NaN|-?Infinity)(?!\w)", "null")


def strict_value(text: Column) -> Column:
    """VARIANT holding the single JSON value of ``text``, or null unless it is strict JSON."""
    return F.when(
        F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull(),
        F.try_variant_get(
            F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant"
        ),
    )


def is_object_text(text: Column) -> Column:
    """True when the first JSON token of (already valid) text opens an object."""
    return text.rlike(r"^[ \t\n\r]*\{")


def error_kind(text: Column, value: Column) -> Column:
    """'not_object' for a valid non-object value, 'syntax' for text that does not parse."""
    return F.when(value.isNull(), F.lit("syntax")).when(~is_object_text(text), F.lit("not_object"))
