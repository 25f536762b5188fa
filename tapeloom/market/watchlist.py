"""The watchlist of tracked symbols and its change requests. Entries are soft-deleted by deactivating them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.times import timestamp_literal
from tapeloom.operators.joins import lookup_join
from tapeloom.operators.topk import deduplicate
from tapeloom.operators.windows import with_row_number

# Maximum length of each watchlist field, in characters.
MAX_FIELD_LENGTHS = {"symbol": 10, "company": 100, "sector": 50}

_WITHIN_LENGTH_LIMITS = " AND ".join(
    f"coalesce(length({name}), 0) <= {limit}"
    for name, limit in MAX_FIELD_LENGTHS.items()
)
_REQUEST_ORDER = "struct(requested_at, request_id)"


def get_active_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct active symbols."""
    return watchlist.filter("is_active").select("symbol").distinct()


def list_active(watchlist: DataFrame) -> DataFrame:
    """Return the active entries with a row number ordered by symbol."""
    return with_row_number(
        watchlist.filter("is_active").select(
            "symbol", "company", "sector", "is_active"
        ),
        ["symbol"],
    )


def filter_to_active_symbols(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the rows whose symbol is active in the watchlist."""
    return lookup_join(
        df, watchlist.filter("is_active").select("symbol"), "symbol", "left_semi"
    )


def build_seed_entries(
    watchlist: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Build an entry from the earliest valid ``preset`` request for each new symbol, preserving its case."""
    presets_df = deduplicate(
        requests.filter(f"request_type = 'preset' AND {_WITHIN_LENGTH_LIMITS}"),
        ["symbol"],
        [F.expr(_REQUEST_ORDER)],
    )
    new_presets_df = presets_df.join(watchlist, "symbol", "left_anti")
    return new_presets_df.selectExpr(
        "symbol", "company", "sector", "true AS is_active"
    ).withColumn("added_at", timestamp_literal(as_of))


def apply_requests(watchlist: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply all ``add`` and ``deactivate`` requests to the watchlist in order. New entries have a null id.

    Requests are aggregated rather than replayed sequentially: the first accepted add supplies a new symbol's
    attributes, and a symbol's latest accepted request determines whether it is active.
    """
    accepted_df = _get_change_requests(requests).filter(
        f"NOT is_add OR ({_WITHIN_LENGTH_LIMITS})"
    )
    net_changes_df = accepted_df.groupBy("symbol").agg(
        F.expr(
            f"min_by(struct(company, sector, requested_at), {_REQUEST_ORDER}) FILTER (WHERE is_add) AS first_add"
        ),
        F.expr(f"max_by(is_add, {_REQUEST_ORDER}) AS ends_active"),
    )
    return (
        watchlist.join(net_changes_df, "symbol", "full")
        .filter("id IS NOT NULL OR first_add IS NOT NULL")
        .selectExpr(
            "id",
            "symbol",
            "IF(id IS NULL, first_add.company, company) AS company",
            "IF(id IS NULL, first_add.sector, sector) AS sector",
            "coalesce(ends_active, is_active) AS is_active",
            "IF(id IS NULL, first_add.requested_at, added_at) AS added_at",
        )
    )


def get_rejected_requests(watchlist: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rejected requests: ``too_long`` adds, and deactivations of a symbol ``not_found`` at request time."""
    changes_df = _get_change_requests(requests)
    too_long_df = changes_df.filter(
        f"is_add AND NOT ({_WITHIN_LENGTH_LIMITS})"
    ).selectExpr("*", "'too_long' AS reason")
    first_adds_df = (
        changes_df.filter(f"is_add AND {_WITHIN_LENGTH_LIMITS}")
        .groupBy("symbol")
        .agg(F.expr(f"min({_REQUEST_ORDER}) AS first_add"))
    )
    unmatched_df = lookup_join(
        changes_df.filter("NOT is_add"),
        watchlist.select("symbol"),
        "symbol",
        "left_anti",
    )
    not_found_df = (
        lookup_join(unmatched_df, first_adds_df, "symbol")
        .filter(f"first_add IS NULL OR {_REQUEST_ORDER} < first_add")
        .selectExpr("* EXCEPT (first_add)", "'not_found' AS reason")
    )
    return too_long_df.unionByName(not_found_df).select(
        "request_id", "requested_at", "request_type", "symbol", "reason"
    )


def _get_change_requests(requests: DataFrame) -> DataFrame:
    changes_df = requests.filter("request_type IN ('add', 'deactivate')")
    return changes_df.withColumns(
        {"symbol": F.upper("symbol"), "is_add": F.expr("request_type = 'add'")}
    )
