"""Host-name folding: case, surrounding white space, port and trailing dots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_host(hostname: Column | str) -> Column:
    """Trim white space, lower-case, drop one trailing ':<digits>', then trailing dots.

    'API.Example.com:443' and 'api.example.com.' both become
    'api.example.com'; null stays null.
    """
    h = F.col(hostname) if isinstance(hostname, str) else hostname
    h = F.lower(F.regexp_replace(h, r"^\s+|\s+$", ""))
    h = F.regexp_replace(h, r":[0-9]+$", "")
    return F.regexp_replace(h, r"\.+$", "")
