"""Extract hosts and sort keys from URLs. Any string is accepted, including malformed URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    substring,
    trim,
    when,
)

# Optional scheme and userinfo, then host (1), port (2), path (3) and query (4).
_URL = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = ("", "80", "443")
_MAX_KEY_LENGTH = 400


def url_host(url: Column) -> Column:
    """Return the lowercase host, or an empty string for a null URL."""
    return _part(url, 1)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts pages by domain: `org,example,blog)/path?a=1&b=2`.

    The key is lowercased, omits the scheme, userinfo, `www.`, default port and fragment, and has
    sorted query parameters. Keys over 400 characters are truncated and suffixed with a digest.
    """
    port, path, query = (_part(url, group) for group in (2, 3, 4))
    host = regexp_replace(url_host(url), r"^www\.|\.$", "")
    key = concat_ws(
        "",
        array_join(reverse(split(host, r"\.")), ","),
        when(~port.isin(*_DEFAULT_PORTS), concat(lit(":"), port)),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query != "", "?"),
        array_join(sort_array(split(query, "&")), "&"),
    )
    truncated_key = concat(substring(key, 1, _MAX_KEY_LENGTH), sha2(key, 256))
    return when(length(key) > _MAX_KEY_LENGTH, truncated_key).otherwise(key)


def _part(url: Column, group: int) -> Column:
    normalized = lower(trim(coalesce(url.cast("string"), lit(""))))
    return regexp_extract(
        regexp_replace(normalized, r"[\x00-\x20]", "%20"), _URL, group
    )
