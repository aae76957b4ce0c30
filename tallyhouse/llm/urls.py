"""Column expressions for parsing and normalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)=|^$"


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return lower_ascii(_extract_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path, from the end of the host to `?` or `#`; empty if absent."""
    return _extract_part(url, 2)


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL, removing its scheme, fragment and tracking parameters; null if no host."""
    query_params = F.filter(
        F.split(_extract_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    path = F.when(extract_path(url) == "", "/").otherwise(extract_path(url))
    host = F.nullif(extract_host(url), F.lit(""))
    return F.concat(host, path, F.lit("?"), F.array_join(query_params, "&"))


def _extract_part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))
