"""Column expressions for parsing URLs. Every component is empty if the URL is null or has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)([^#]*)"


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to a ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string, including the leading ``?``."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_REGEX, group_index), lit(""))
