"""URL parsing based on string matching, so that partial URLs are also supported.

Values are not URL-decoded, and ports and fragments are not stripped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.columns import ColumnOrName


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text before the first ``/`` or ``?``, after stripping HTTP(S) and Android app schemes."""
    return F.regexp_extract(
        F.regexp_replace(url, "(android-app|https?)://", ""), "^[^/?]*", 0
    )


def url_path(url: ColumnOrName) -> Column:
    """Strip the scheme and extract the text between the first ``/`` and the next ``?``, or all of it if neither occurs."""
    stripped_url = F.regexp_replace(url, "https?://", "")
    return F.when(
        stripped_url.rlike("[/?]"), F.regexp_extract(stripped_url, "/([^?]*)", 1)
    ).otherwise(stripped_url)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value between the first ``name=`` (even within a longer name) and the next ``&``; null if missing."""
    remainder = F.split_part(url, F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.substring_index(remainder, "&", 1), F.lit(""))
