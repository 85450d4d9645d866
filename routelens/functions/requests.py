"""Request-level expressions: status classes, path forms, user-agent products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_server_error(status: Column | str = "status_code") -> Column:
    """True for 500-599; false (not null) for any other or null status."""
    s = _c(status)
    return F.coalesce(s.between(500, 599), F.lit(False))


def is_client_error(status: Column | str = "status_code") -> Column:
    s = _c(status)
    return F.coalesce(s.between(400, 499), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows for which cond is true, as a bigint; 0 when none."""
    return F.count(F.when(cond, F.lit(1)))


def status_class(status: Column | str = "status_code") -> Column:
    """'1xx'..'5xx' for 100-599, 'other' for any other code (including 0), 'unknown' for null."""
    s = _c(status)
    return (
        F.when(s.isNull(), F.lit("unknown"))
        .when(s.between(100, 599), F.concat(F.floor(s / 100).cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


def path_only(path: Column | str = "path") -> Column:
    """The path up to, not including, the first '?'."""
    return F.substring_index(_c(path), "?", 1)


def path_template(path: Column | str = "path") -> Column:
    """path_only with every all-ASCII-digit segment replaced by '{id}'."""
    segments = F.split(path_only(path), "/", -1)
    return F.array_join(
        F.transform(segments, lambda s: F.when(s.rlike(r"^[0-9]+$"), F.lit("{id}")).otherwise(s)),
        "/",
    )


def user_agent_product(user_agent: Column | str = "user_agent") -> Column:
    """The product token: trimmed agent text cut before the first '/' or space.

    Null for a null agent, or when the token is empty or '-'. Case is kept.
    """
    ua = F.regexp_replace(_c(user_agent), r"^\s+|\s+$", "")
    token = F.regexp_extract(ua, r"^([^/ ]*)", 1)
    return F.when(ua.isNull() | (token == "") | (token == "-"), F.lit(None).cast("string")).otherwise(token)
