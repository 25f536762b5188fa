"""Small synthetic input tables of edge-case data that satisfy only the declared key constraints.

The data includes nulls, ties, boundary values, extreme values for each type, and unusual strings.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

from tapeloom.sources import schemas
from tests.helpers import NOW, ago

SYMBOLS = ["BUSY"] * 8 + [
    "A",
    "A",
    "a",
    "A ",
    "",
    "É",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "📰",
    "O'X",
    "%s",
]
TIMES = [
    *(
        ago(days=days, microseconds=offset)
        for days in (0, 1, 2, 3, 4, 30)
        for offset in (-1, 0, 1)
    ),
    *(
        datetime(2025, 3, 10, tzinfo=timezone.utc) + timedelta(microseconds=offset)
        for offset in (-1, 0)
    ),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc),
]
TEXTS = [
    "",
    " ",
    "\t",
    "N/A",
    "Technology",
    "3D Printing",
    "Record\N{NO-BREAK SPACE}profit LOW",
    "é 📰 loss",
    "x " * 60,
]
VALUES_BY_TYPE = {
    schemas.MONEY: [
        "0",
        "-1",
        "0.0001",
        "0.005",
        "1",
        "1.0001",
        "2.5",
        "1000",
        "1000.0001",
        "99999999.9999",
    ],
    schemas.PERCENT: [
        "0",
        "2",
        "-2",
        "50",
        "-50.0001",
        "-0.001",
        "0.005",
        "-5",
        "5",
        "0.5",
        "9999.9999",
    ],
    schemas.PROBABILITY: ["0", "0.0005", "0.5", "0.125", "1"],
    "double": [
        10.0,
        10.0,
        10.03125,
        12.5,
        12.5,
        15.0,
        9.99996,
        0.0,
        -0.0,
        4e-5,
        1e8,
        math.nan,
        math.inf,
    ],
    "bigint": [0, -1, 1, 1, 7, 1234, 1234, 2**40],
    "boolean": [True, True, False],
    "timestamp": TIMES,
    "string": TEXTS,
    "symbol": SYMBOLS,
    "label": [0, 1, 2, 3],
    "scorer": ["lexicon", "lexicon", "model", "model", "other"],
    "sentiment": ["NEGATIVE", "NEUTRAL", "POSITIVE", "NONE"],
    "sentiment_id": range(-40, 40),
    "bar_size": ["1d", "1d", "1m", "1h"],
    "request_type": ["add", "deactivate", "preset", "ADD"],
    "url": [
        "",
        "?",
        "/",
        "http://",
        "a?b/c?region=",
        "https://a/b?subregion=x&region=y",
        "android-app://a/b#c",
    ],
    **dict.fromkeys(
        ["predicted_direction", "actual_direction", "predicted_dir"],
        ["UP", "DOWN", "up"],
    ),
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(
        columns: schemas.Columns, count: int, *non_nullable: str
    ) -> list[dict]:
        """Generate random rows. If the first column is a bigint, treat it as the unique key."""

        def generate_value(name):
            is_null = name not in non_nullable and rng.random() < 0.1
            return (
                None
                if is_null
                else rng.choice(
                    VALUES_BY_TYPE.get(name)
                    or VALUES_BY_TYPE.get(columns[name], [None])
                )
            )

        key = next(iter(columns))
        row_keys = [
            {key: id} if columns[key] == "bigint" else {}
            for id in rng.sample(range(-count, count), count)
        ]
        return [
            {name: generate_value(name) for name in columns} | row_key
            for row_key in row_keys
        ]

    ticks = generate_rows(schemas.STOCK_PRICES, 900, "symbol", "price", "event_time")
    for row in ticks[::2]:
        row["event_time"] = ago(minutes=rng.randrange(7000))

    dates = [
        date(2024, 11, 30),
        date(2024, 12, 1),
        *(NOW.date() + timedelta(days) for days in range(-8, 2)),
    ]
    symbols = list(dict.fromkeys(SYMBOLS))
    daily_keys = rng.sample(
        [{"symbol": symbol, "date": day} for symbol in symbols for day in dates], 80
    )
    daily_rows = [
        row | daily_key
        for row, daily_key in zip(
            generate_rows(schemas.DAILY_STOCK_SUMMARY, 80), daily_keys
        )
    ]

    watchlist = [
        row | {"symbol": symbol}
        for row, symbol in zip(generate_rows(schemas.WATCHED_SYMBOLS, 8), symbols)
    ]
    watchlist[0]["is_active"] = True

    bar_key = ("symbol", "bar_size", "bar_time", "fetched_at")
    bars = list(
        {
            tuple(map(bar.get, bar_key)): bar
            for bar in generate_rows(schemas.QUOTE_BARS, 900, *bar_key)
        }.values()
    )

    def build_message(offset, row):
        prices = {
            name: row[name] and float(row[name])
            for name in ("price", "open", "high", "low")
        }
        return {
            "msg_offset": offset,
            "msg_value": json.dumps(row | prices, default=datetime.isoformat),
        }

    return {
        "stock_prices": ticks,
        "tick_messages": [
            build_message(offset, row)
            for offset, row in enumerate(generate_rows(schemas.STOCK_PRICES, 200))
        ],
        "quote_bars": bars + bars[:50],
        "daily_stock_summary": daily_rows,
        "watched_symbols": watchlist,
        "watchlist_requests": generate_rows(
            schemas.WATCHLIST_REQUESTS, 60, "requested_at", "request_type", "symbol"
        ),
        "news_feeds": generate_rows(schemas.NEWS_FEEDS, 40, "symbol", "fetched_at"),
        "labelled_headlines": generate_rows(schemas.LABELLED_HEADLINES, 40),
        "sentiment_scores": generate_rows(schemas.SENTIMENT_SCORES, 200, "scorer"),
        "price_predictions": generate_rows(
            schemas.PRICE_PREDICTIONS, 200, "symbol", "current_price", "predicted_price"
        ),
        "price_direction_predictions": generate_rows(
            schemas.PRICE_DIRECTION_PREDICTIONS, 80
        ),
        "llm_reports": generate_rows(schemas.LLM_REPORTS, 30, "symbol", "report"),
    }
