"""Tests for merging requests into the watchlist and seeding it."""

import random

from tapeloom.market import jobs, queries
from tests.helpers import NOW, Site, ago, assert_same_rows, records, values

EXISTING_ENTRIES = [
    {
        "id": 7,
        "symbol": "OLD",
        "company": "Old Co",
        "sector": None,
        "is_active": False,
        "added_at": None,
    },
    {
        "id": 8,
        "symbol": "low",
        "company": None,
        "sector": "x",
        "is_active": None,
        "added_at": ago(days=9),
    },
]


def replay_requests(requests):
    """Apply requests in chronological order and return entries by symbol and rejection reasons by request ID."""
    entries = {
        row["symbol"]: {column: row[column] for column in row if column != "id"}
        for row in EXISTING_ENTRIES
    }
    rejections = {}
    for request in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        symbol = request["symbol"].upper()
        request_type = request["request_type"]
        details = {
            "company": request["company"],
            "sector": request["sector"],
            "added_at": request["requested_at"],
        }
        if request_type == "add" and (
            len(symbol) > 10
            or len(details["company"] or "") > 100
            or len(details["sector"]) > 50
        ):
            rejections[request["request_id"]] = "too_long"
        elif request_type == "add":
            entries.setdefault(symbol, {"symbol": symbol, **details})[
                "is_active"
            ] = True
        elif request_type == "deactivate" and symbol in entries:
            entries[symbol]["is_active"] = False
        elif request_type == "deactivate":
            rejections[request["request_id"]] = "not_found"
    return entries, rejections


def test_merge_matches_sequential_replay(spark, tmp_path, either_size):
    rng = random.Random(11)
    symbols = [
        "old",
        "low",
        "",
        " a",
        "é",
        "ßßßßß",
        "ßßßßßß",
        *(f"s{n}" for n in range(40)),
        *["busy"] * 20,
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": ago(minutes=rng.randrange(6)),
            "request_type": rng.choice(["add", "deactivate", "preset"]),
            "symbol": rng.choice(symbols),
            "company": rng.choice(
                [None, f"Company {request_id}", "c" * 100, "c" * 101]
            ),
            "sector": rng.choice(["", "📰" * 50, "Energy", "s" * 51]),
        }
        for request_id in range(300)
    ]
    site = Site(
        spark, tmp_path, watched_symbols=EXISTING_ENTRIES, watchlist_requests=requests
    )
    expected_entries, expected_rejections = replay_requests(requests)
    assert {
        row["symbol"]: row for row in records(site.run(queries.watchlist_merge))
    } == expected_entries
    assert (
        dict(
            values(
                site.open().table(jobs.REJECTED_REQUESTS).read(), "request_id", "reason"
            )
        )
        == expected_rejections
    )
    ids_by_symbol = dict(values(site.open().watchlist.read(), "symbol", "id"))
    assert (
        ids_by_symbol["OLD"],
        ids_by_symbol["low"],
        len(set(ids_by_symbol.values())),
    ) == (7, 8, len(expected_entries))


def test_seed_creates_table_and_is_idempotent(spark, tmp_path):
    seeds = [
        ("a", "c" * 101),
        ("a", "First"),
        ("a", "Second"),
        ("A", None),
        ("elevenchars", None),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOW,
            "request_type": "preset",
            "symbol": symbol,
            "company": company,
        }
        for request_id, (symbol, company) in enumerate(seeds)
    ]
    site = Site(spark, tmp_path, watchlist_requests=requests)
    seeded_df = site.run(queries.seed_watchlist)
    assert values(site.open().watchlist.read(), "id", "symbol", "company") == [
        (1, "A", None),
        (2, "a", "First"),
    ]
    assert_same_rows(site.run(queries.seed_watchlist, as_of=ago(days=-1)), seeded_df)
