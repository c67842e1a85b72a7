"""Date text to DATE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitlake.functions.text import SQL_WHITE_SPACE, collapse_ws

# Month name, day of one or two digits, four-digit year.
LISTING_DATE_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"


def parse_listing_date(c: Column) -> Column:
    """``Jun 02, 2026`` / ``January 15, 2025`` / ``jun 2, 2026`` to a DATE.

    White-space runs collapse to one space first.  The month is an English
    short or full name, matched case-insensitively (Spark's date parser is);
    the day may carry a leading zero.  Impossible dates (``Feb 30, 2026``),
    extra words and blanks give NULL.
    """
    s = collapse_ws(c)
    return F.when(
        s.rlike(LISTING_DATE_SHAPE),
        F.coalesce(F.try_to_date(s, "MMM d, yyyy"), F.try_to_date(s, "MMMM d, yyyy")),
    )


def listing_date_sql(col: str) -> str:
    """``parse_listing_date`` as a DuckDB SQL expression, for tests."""
    s = f"trim(regexp_replace({col}, '{SQL_WHITE_SPACE}+', ' ', 'g'))"
    return (f"CASE WHEN regexp_full_match({s}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN CAST(coalesce(try_strptime({s}, '%b %d, %Y'), try_strptime({s}, '%B %d, %Y')) AS DATE) END")
