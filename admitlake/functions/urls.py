"""URL rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def result_id_from_url(url: Column) -> Column:
    """The last maximal run of ASCII digits anywhere in the url, as a long.

    ``/result/123`` -> 123, ``/result/123?p=2`` -> 2, ``/result/123/`` -> 123.
    NULL for a NULL url, a url without digits, or a number beyond 64 bits.
    """
    digits = F.regexp_extract(url, r"([0-9]+)[^0-9]*$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def url_scheme(url: Column) -> Column:
    """The scheme of an absolute url (``https``), else ``""``."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)


def url_host(url: Column) -> Column:
    """The host of a ``scheme://host[:port]/...`` url, lower-cased, else ``""``."""
    return F.lower(
        F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def url_path_and_query(url: Column) -> Column:
    """Path plus query of a url (``/survey/?page=2``); ``/`` when the path is empty."""
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)", 1)
    return F.when(rest == "", F.lit("/")).when(rest.startswith("?"), F.concat(F.lit("/"), rest)).otherwise(rest)


# ``result_id_from_url`` as a DuckDB SQL expression over a ``url`` column.
RESULT_ID_SQL = "TRY_CAST(nullif(regexp_extract(url, '([0-9]+)[^0-9]*$', 1), '') AS BIGINT)"
