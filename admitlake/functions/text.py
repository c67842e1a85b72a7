"""Text rules as Column expressions (JVM side) plus one Arrow-batched helper.

Spark's ``trim`` removes only spaces and Java's ``\\s`` misses several Unicode
white-space characters, while the rules here follow Python's notion of white
space.  The character class below is Unicode white space (``(?U)\\s``) plus the
four information separators U+001C..U+001F, which Python also treats as white
space.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from admitlake.session import ship_package

WS = r"[\s\x1c-\x1f]"
_WS_RUN = rf"(?U){WS}+"
_EDGE_WS = rf"(?U)^{WS}+|{WS}+$"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode, tabs, no-break spaces)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def collapse_ws(c: Column) -> Column:
    """Collapse every white-space run to one space, then strip the edges."""
    return F.trim(F.regexp_replace(c, _WS_RUN, " "))


def blank_to_null(c: Column) -> Column:
    """NULL for text that is empty after stripping; other text unchanged."""
    return F.when(strip_ws(c) == "", F.lit(None).cast("string")).otherwise(c)


def empty_to_null(c: Column) -> Column:
    """NULL for exactly ``""``; white space is kept as is."""
    return F.nullif(c, F.lit(""))


def title_case(c: Column) -> Column:
    """Python-style title case: a cased letter after a non-cased character is
    upper-cased, every other cased letter lower-cased (``king's`` -> ``King'S``,
    ``urbana-champaign`` -> ``Urbana-Champaign``).  ``initcap`` differs: it only
    capitalizes after spaces."""
    runs = F.regexp_extract_all(c, F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^[{_CASED}]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def lower_word_of(c: Column) -> Column:
    """Turn the whole word ``Of`` into ``of`` (``University Of X`` -> ``University of X``)."""
    return F.regexp_replace(c, r"(?U)\bOf\b", "of")


# Markup that counts as a tag: comments, and ``<`` directly followed by a tag
# name, ``/``, ``!`` or ``?``.  A lone ``a < b`` is text, not a tag.
_TAG = re.compile(r"<!--.*?-->|<[A-Za-z/!?][^<>]*>", re.S)


def _decode_markup(text: str) -> str:
    value = html.unescape(text)
    if "<" in value and ">" in value:
        value = _TAG.sub(" ", value)
    return value


@F.pandas_udf(T.StringType())
def _decode_markup_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else _decode_markup(v))


def clean_text(c: Column) -> Column:
    """Decode entities, drop tags (each leaving a space), collapse white space,
    strip, and turn blank text into NULL.

    Only texts holding ``&`` or ``<`` are sent to Python (others arrive as NULL
    in the Arrow batch and cost nothing); the white-space rules stay in the JVM.
    """
    ship_package()
    needs_python = c.contains("&") | c.contains("<")
    decoded = F.when(needs_python, _decode_markup_udf(F.when(needs_python, c))).otherwise(c)
    collapsed = collapse_ws(decoded)
    return F.nullif(collapsed, F.lit(""))


# The white space of ``WS`` in DuckDB regular-expression syntax, for SQL that
# states the same rules in tests.
SQL_WHITE_SPACE = r"[\s\pZ\x{1c}-\x{1f}\x{85}]"
