"""Site URL paths and column expressions for parsing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    url_decode,
)

START_PAGE = "/start"
SEARCH_PAGE = "/find"
ITEM_PREFIX = "/item/"
ADD_TO_BASKET = "/basket/add"
CHECKOUT_PAGE = "/checkout"


def page_path(url: Column | str = "page_url") -> Column:
    """Strip the query string and fragment from ``url``."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def is_page(path: str) -> Column:
    """Match events on page ``path``. The prefix filter is cheap and is pushed down to the scan."""
    return col("page_url").startswith(path) & (page_path() == path)


def is_basket_add() -> Column:
    """Check whether an event is an add-to-basket click."""
    return (col("action") == "click") & is_page(ADD_TO_BASKET)


def search_term(url: Column | str = "page_url") -> Column:
    """Extract the first ``q`` parameter, URL-decoded, lowercased and with spaces normalized.

    Returns null if the parameter is missing, is blank or contains an invalid ``%`` escape.
    """
    query = regexp_extract(substring_index(url, "#", 1), r"(?s)\?(.*)", 1)
    encoded = regexp_extract(query, r"(?:^|&)q=([^&]*)", 1)
    validated = regexp_extract(encoded, r"(?s)^(?!.*%(?![0-9A-Fa-f]{2})).*", 0)
    normalized = regexp_replace(lower(url_decode(validated)), " +", " ")
    return nullif(trim(normalized), lit(""))
