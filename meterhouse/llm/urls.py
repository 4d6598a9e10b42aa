"""URL parsing and canonicalization with SQL expressions that accept any string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    substr,
    trim,
    when,
)

_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\\\s]*)(?::([0-9]*))?([^?#]*)(\?[^#]*)?"
)
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9]+(\.[0-9]+){3})$"


def host(url: Column) -> Column:
    """Extract the lowercase host, without credentials, port or trailing dot."""
    return rtrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))


def is_ip_address(host_name: Column) -> Column:
    """Return whether a host is an IP address, and therefore has no parent domains."""
    return host_name.rlike(_IP_ADDRESS_PATTERN)


def path(url: Column) -> Column:
    """Extract the raw path, without the query string or fragment."""
    return trim(regexp_extract(url, _URL_PATTERN, 3))


def sort_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together, such as ``com,example)/a?x=1``.

    Case, scheme, a leading ``www``, default ports, the fragment and parameter order are ignored.
    Returns ``-`` for a null URL.
    """
    host_name = regexp_replace(host(url), r"^www[0-9]*\.", "")
    host_key = when(is_ip_address(host_name), host_name).otherwise(
        array_join(reverse(split(host_name, r"\.")), ",")
    )
    port = regexp_extract(url, _URL_PATTERN, 2)
    port = when(port.isin("", "80", "443"), "").otherwise(concat(lit(":"), port))
    parameters = split(substr(lower(regexp_extract(url, _URL_PATTERN, 4)), lit(2)), "&")
    query = array_join(sort_array(array_remove(parameters, "")), "&")
    base_key = concat(host_key, port, lit(")/"), trim(lower(path(url)), lit("/")))
    return concat_ws("?", coalesce(base_key, lit("-")), nullif(query, lit("")))
