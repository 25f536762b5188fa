"""Tests for serving views, report context, prompts and report generation."""

import io
import json
import time
from decimal import ROUND_HALF_UP, Decimal
from unittest import mock

import pytest

from tapeloom.serving import clients, queries, sql
from tapeloom.serving.reports import complete_prompts
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    make_df,
    records,
    run_sql,
    tick,
    values,
    make_watchlist_rows,
)

# Synthetic headline containing special characters.
HEADLINE = 'Quoted "100%s" \\ é📰\nsecond line'


@pytest.fixture
def site(spark, tmp_path):
    """Seed three symbols: FULL has data in every source, HOLLOW has mostly null fields, and BARE has no rows."""
    scores = [
        {
            "scorer": "lexicon",
            "symbol": "FULL",
            "headline": "older",
            "analyzed_at": ago(days=2),
        },
        {
            "scorer": "lexicon",
            "symbol": "FULL",
            "headline": HEADLINE,
            "sentiment": "NEUTRAL",
            "confidence": 0.125,
        },
        {
            "scorer": "model",
            "symbol": "FULL",
            "sentiment": "POSITIVE",
            "score_pos": 0,
            "analyzed_at": NOW,
        },
        {
            "scorer": "model",
            "symbol": "FULL",
            "sentiment": "NEGATIVE",
            "score_neg": 0.9,
            "analyzed_at": NOW,
        },
        {"scorer": "lexicon", "symbol": "HOLLOW"},
        {
            "scorer": "model",
            "symbol": "HOLLOW",
            "sentiment": "NEGATIVE",
            "analyzed_at": NOW,
        },
    ]
    forecast = {
        "current_price": 2,
        "predicted_price": 3,
        "predicted_change": 50,
        "predicted_direction": "UP",
    }
    direction_prediction = {
        "predicted_dir": "DOWN",
        "confidence": 0.6,
        "prob_up": 0.4,
        "prob_down": 0.6,
    }
    return Site(
        spark,
        tmp_path,
        watched_symbols=make_watchlist_rows("FULL", "HOLLOW", "BARE"),
        stock_prices=[tick(1, "FULL", 0, "1234.565", volume=1_234_567)],
        daily_stock_summary=[
            {
                "id": 1,
                "symbol": "FULL",
                "date": NOW.date(),
                "close": 0,
                "daily_return": -0.001,
            }
        ],
        sentiment_scores=[{"id": row_id, **row} for row_id, row in enumerate(scores)],
        price_predictions=[{"id": 1, "symbol": "FULL", **forecast}],
        price_direction_predictions=[
            {"id": 1, "symbol": "FULL", **direction_prediction},
            {"id": 2, "symbol": "HOLLOW"},
        ],
    )


@pytest.mark.parametrize(
    "view",
    [
        queries.prices_view,
        queries.sentiment_view,
        queries.predictions_view,
        queries.latest_report,
    ],
)
def test_view_symbol_filter_is_case_insensitive(spark, samples, view):
    df = view(spark, str(samples / "sf0.001"))
    symbol = values(df, "symbol")[0]
    assert_same_rows(
        view(spark, str(samples / "sf0.001"), symbol=symbol.lower()),
        df.filter(df.symbol == symbol),
    )


def test_prices_view_applies_limit_and_includes_invalid_ticks(spark, tmp_path):
    site = Site(
        spark,
        tmp_path,
        stock_prices=[tick(row_id, "A", 0, -1, ingested_at=NOW) for row_id in range(4)],
    )
    view_df = site.run(queries.prices_view, limit=2)
    assert values(view_df, "position", "id", "snapshot_price") == [
        (1, 3, None),
        (2, 2, None),
    ]


def test_symbol_with_only_direction_prediction_has_position_zero(site):
    view_df = site.run(queries.predictions_view)
    assert values(view_df, "symbol", "position", "total", "correct") == [
        ("FULL", 1, 0, None),
        ("HOLLOW", 0, 0, None),
    ]


def test_context_json_omits_keys_for_missing_sources(site):
    documents = values(
        site.run(queries.context_json),
        "symbol",
        "nested_sections",
        "headline_count",
        "data_snapshot",
    )
    assert [row[:3] for row in documents] == [
        ("BARE", 0, 0),
        ("FULL", 3, 2),
        ("HOLLOW", 1, 1),
    ]
    empty_doc, full_doc, sparse_doc = (json.loads(row[3]) for row in documents)
    assert empty_doc == {"symbol": "BARE", "sentiment_headlines": []}
    assert sparse_doc == {
        "symbol": "HOLLOW",
        "sentiment_headlines": [{}],
        "nn_direction": {},
    }
    assert full_doc == {
        **{
            "symbol": "FULL",
            "price": 1234.565,
            "ma5": 1234.565,
            "ma20": 1234.565,
            "ma5_signal": "BEARISH",
        },
        **{
            "pct_change": 0,
            "volume": 1_234_567,
            "last_date": "2025-03-14",
            "daily_return": -0.001,
        },
        "sentiment_headlines": [
            {"text": HEADLINE, "sentiment": "NEUTRAL", "confidence": 0.125},
            {"text": "older"},
        ],
        "nn_sentiment": {
            "avg_positive": 0,
            "avg_negative": 0.9,
            "dominant": "NEGATIVE",
        },
        "lstm_prediction": {
            "current_price": 2,
            "predicted_price": 3,
            "predicted_change": 50,
            "direction": "UP",
        },
        "nn_direction": {
            "direction": "DOWN",
            "confidence": 0.6,
            "prob_up": 0.4,
            "prob_down": 0.6,
        },
    }


def test_prompts_include_one_line_per_available_section(site):
    prompts_df = site.run(queries.report_prompts)
    empty_row, full_row, sparse_row = values(prompts_df, *prompts_df.columns)
    assert empty_row[:-1] == ("BARE", "N/A", "N/A", "N/A", "N/A", "+0.00%", "0")
    assert full_row[:-1] == (
        "FULL",
        "$1234.57",
        "$1234.57",
        "$1234.57",
        "BEARISH",
        "-0.00%",
        "1,234,567",
    )
    for *fields, prompt in (empty_row, full_row, sparse_row):
        assert all(text in prompt for text in [*fields, "three sentences", "100 words"])
    expected_sections = [
        f"Headline: {HEADLINE} (NEUTRAL, confidence 0.13)",
        "Headline: older (N/A, confidence N/A)",
        "Model sentiment: mostly NEGATIVE (positive 0.00, negative 0.90).",
        "Price forecast: $3.00 (+50.00%, UP).",
        "Direction call: DOWN (confidence 0.60, chance of a rise 0.40).",
    ]
    assert "\n".join(expected_sections) in full_row[-1]
    assert (len(empty_row[-1].splitlines()), len(sparse_row[-1].splitlines())) == (4, 5)


def test_sample_prompts_and_json_match_reference_context(spark, samples):
    sample_dir = samples / "sf0.01"
    prompts = dict(
        values(queries.report_prompts(spark, str(sample_dir)), "symbol", "prompt")
    )
    documents = dict(
        values(queries.context_json(spark, str(sample_dir)), "symbol", "data_snapshot")
    )
    contexts = records(run_sql(sample_dir, sql.SYMBOL_CONTEXT))
    assert prompts.keys() == documents.keys() == {row["symbol"] for row in contexts}
    for row in contexts:
        prompt, document = prompts[row["symbol"]], json.loads(
            documents[row["symbol"]], parse_float=Decimal
        )
        assert [item.get("text") for item in document["sentiment_headlines"]] == row[
            "headlines"
        ]
        assert all(
            document.get(name) == row[name]
            for name in ("price", "ma20", "pct_change", "daily_close")
        )
        prices = [
            row[name]
            for name in ("price", "ma5", "ma20", "predicted_price")
            if row[name] is not None
        ]
        assert all(
            f"${price.quantize(Decimal('0.01'), ROUND_HALF_UP)}" in prompt
            for price in prices
        )
        assert all(
            headline in prompt for headline in row["headlines"] if headline is not None
        )


def test_generate_reports_calls_client_once_per_symbol_and_records_errors(
    site, tmp_path
):
    call_log = tmp_path / "calls"

    class PartiallyFailingClient:
        model = "moody-1"

        def complete(self, prompt, config):
            with call_log.open("a") as log_file:
                print(
                    config.temperature,
                    config.top_p,
                    config.max_tokens,
                    config.timeout_seconds,
                    file=log_file,
                )
            if "BARE" in prompt:
                raise ConnectionError("refused")
            return "\n A made-up answer. "

    site.land(llm_reports=[{"id": 9, "symbol": "OLD", "report": "kept"}])
    for _ in range(2):
        reports_df = site.run(queries.generate_reports, client=PartiallyFailingClient())
    assert values(reports_df, "symbol", "report", "model", "generated_at") == [
        ("BARE", "Unable to generate report: refused", "moody-1", NOW),
        *[
            (symbol, "A made-up answer.", "moody-1", NOW)
            for symbol in ("FULL", "HOLLOW")
        ],
    ]
    documents_df = site.run(queries.context_json).select("symbol", "data_snapshot")
    assert_same_rows(reports_df.select(documents_df.columns), documents_df)
    assert call_log.read_text().splitlines() == ["0.3 0.9 200 120"] * 3
    assert values(site.open().reports.read(), "id") == [9, 10, 11, 12]


def test_timeout_is_enforced_when_client_ignores_it(spark):
    class SlowClient:
        def complete(self, prompt, config):
            time.sleep(float(prompt))
            return "awake"

    prompts_df = make_df(
        spark, {"prompt": "string"}, [{"prompt": "0"}, {"prompt": "60"}]
    )
    reports_df = complete_prompts(
        prompts_df,
        SlowClient(),
        clients.GenerationConfig(timeout_seconds=1),
        concurrency=1,
    )
    assert values(reports_df, "report") == [
        "Unable to generate report: no answer within 1 seconds",
        "awake",
    ]


def test_complete_prompts_respects_concurrency_limit(spark):
    class TimingClient:
        def complete(self, prompt, config):
            start = time.time()
            time.sleep(0.2)
            return f"{start} {time.time()}"

    prompts_df = spark.range(12).selectExpr("string(id) AS prompt")
    call_intervals = [
        tuple(map(float, text.split()))
        for text in values(
            complete_prompts(prompts_df, TimingClient(), concurrency=2), "report"
        )
    ]
    assert (
        max(
            sum(start <= timestamp < end for start, end in call_intervals)
            for timestamp, _ in call_intervals
        )
        <= 2
    )


def test_http_client_sends_prompt_and_generation_config():
    with mock.patch.object(
        clients, "urlopen", return_value=io.BytesIO(b'{"choices": [{"text": "hi"}]}')
    ) as urlopen:
        assert (
            clients.HttpClient("http://models.example/", "small").complete(
                "é", clients.GenerationConfig()
            )
            == "hi"
        )
    (request,), kwargs = urlopen.call_args
    assert (request.full_url, kwargs) == (
        "http://models.example/v1/completions",
        {"timeout": 120},
    )
    expected_payload = {
        "model": "small",
        "prompt": "é",
        "temperature": 0.3,
        "top_p": 0.9,
        "max_tokens": 200,
    }
    assert json.loads(request.data) == expected_payload
