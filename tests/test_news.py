"""Tests for headline extraction, lexicon sentiment scoring and the headline model."""

from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tapeloom.news import queries
from tapeloom.news.classifier import LABELS, HeadlineModel
from tests.brute_force import parse_headlines, score_with_lexicon
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    records,
    values,
    make_watchlist_rows,
)


def rss(*titles: str, items: str = "") -> str:
    title_items = "".join(f"<item><title>{title}</title></item>" for title in titles)
    return f'<rss version="2.0"><channel><title>The channel</title>\n{title_items}{items}</channel></rss>'


# Synthetic feeds covering unusual and malformed XML.
EDGE_CASE_FEEDS = [
    *[
        None,
        "",
        " ",
        "no markup",
        "<html><body>Try later.<br></body></html>",
        "<rss/>",
        rss(),
    ],
    rss(" Outer  space ", "", "  ", "same", "same", "sixth"),
    rss(
        "a &amp; &lt;b&gt; &#233;&#x1F4F0;",
        "<![CDATA[<i>&amp; </rss> x]]> y",
        "a<!-- </rss> -->b",
        "null",
        "007",
    ),
    '<?xml version="1.0" encoding="UTF-8"?>\n<!-- <feed> --><?style x?>'
    + rss("two\nlines")
    + "\n<!-- end -->\n",
    "\N{ZERO WIDTH NO-BREAK SPACE}" + rss("after a byte order mark"),
    '<!DOCTYPE rss SYSTEM "rss.dtd">' + rss("after a document type"),
    "<!DOCTYPE rss [<!ELEMENT rss ANY><!-- it's ]> -->]>"
    + rss("after an internal subset"),
    '<!DOCTYPE rss [<!ENTITY co "Acme"><!ENTITY ad "&co; > all">]>'
    + rss("&ad;!", "<![CDATA[&co;]]> &co;"),
    '<!DOCTYPE rss [<!ENTITY outside SYSTEM "made-up.txt">]>' + rss("&outside;"),
    rss(
        "a <b>bold</b> c",
        "<i x='>'>d</i><br/> <![CDATA[<u>]]>",
        "plain",
        "<![CDATA[<!DOCTYPE x>]]>",
    ),
    rss("a <b>never closed"),
    rss(
        items='<item a="1">x<link/><title b="2">first</title><title>second</title><x><title>deep</title></x></item>'
    ),
    rss(
        "a", items="<image><title>no item</title></image><item><title>b</title></item>"
    ),
    rss("a").replace(
        "</rss>", "<channel/><channel><item><title>b</title></item></channel></rss>"
    ),
    rss(*"abcde", items="<item><link>the sixth has no title</link></item>"),
    rss("a", items="<item/>"),
    rss("a", items="<item>only text</item>"),
    rss(items='<item><m:title xmlns:m="urn:m">other</m:title></item>'),
    *[
        rss("a")[:-3],
        rss("a")[:-6],
        rss("a") + "junk",
        rss("a") * 2,
        rss("a").replace("rss", "feed"),
    ],
    *[
        rss("a & b"),
        rss("a&nbsp;b"),
        rss("a", items="<link><b></link>"),
        ' <?xml version="1.0"?>' + rss("a"),
    ],
]


def expected_headlines(feeds):
    return [
        (feed["feed_id"], position, headline)
        for feed in feeds
        for position, headline in enumerate(parse_headlines(feed["xml"]), start=1)
    ]


def test_edge_case_feed_headlines_match_strict_parser(spark, tmp_path):
    feeds = [
        {"feed_id": id, "symbol": "A", "xml": xml}
        for id, xml in enumerate(EDGE_CASE_FEEDS)
    ]
    headlines_df = Site(spark, tmp_path, news_feeds=feeds).run(
        queries.extract_headlines
    )
    assert values(
        headlines_df, "feed_id", "position", "headline"
    ) == expected_headlines(feeds)


def test_sample_feed_headlines_match_strict_parser(spark, samples):
    feeds = pq.read_table(samples / "sf0.1" / "news_feeds.parquet").to_pylist()
    headlines_df = queries.extract_headlines(spark, str(samples / "sf0.1"))
    assert values(headlines_df, "feed_id", "position", "headline") == sorted(
        expected_headlines(feeds)
    )


def test_lexicon_counts_distinct_whole_words_across_full_text(spark, tmp_path):
    texts = [
        "RECORD record",
        "low\tloss profit",
        "high low",
        "record,",
        None,
        "and " * 5000 + "weak",
    ]
    site = Site(
        spark,
        tmp_path,
        labelled_headlines=[{"id": id, "text": text} for id, text in enumerate(texts)],
    )
    scores = values(
        site.run(queries.lexicon_sentiment),
        "id",
        "sentiment",
        "score_neg",
        "score_pos",
        "confidence",
    )
    assert [row[1:] for row in scores] == [
        ("POSITIVE", 0.0909, 0.9091, 0.9091),
        ("NEGATIVE", 0.6452, 0.3548, 0.6452),
        *[("NEUTRAL", 0.33, 0.33, 0.5)] * 3,
        ("NEGATIVE", 0.9091, 0.0909, 0.9091),
    ]


def test_news_sentiment_uses_latest_feed_or_fallback_and_is_idempotent(spark, tmp_path):
    fetches = [
        ("FED", 2, rss("old")),
        ("FED", 1, rss("tied")),
        ("FED", 1, rss("profit", "profit")),
    ]
    fetches += [
        ("BROKEN", 1, "<rss>"),
        ("BROKEN", 2, rss("old")),
        ("UNLISTED", 1, rss("x")),
    ]
    feeds = [
        {
            "feed_id": id,
            "symbol": symbol,
            "fetched_at": ago(hours=age_hours),
            "xml": xml,
        }
        for id, (symbol, age_hours, xml) in enumerate(fetches)
    ]
    history = [("lexicon", text) for text in ("a", "loss", "c", "d", None)] + [
        ("model", "e")
    ]
    scores = [
        {"id": id, "scorer": scorer, "symbol": "BROKEN", "headline": text}
        for id, (scorer, text) in enumerate(history)
    ]
    watchlist = make_watchlist_rows("FED", "BROKEN", "QUIET")
    site = Site(
        spark,
        tmp_path,
        news_feeds=feeds,
        sentiment_scores=scores,
        watched_symbols=watchlist,
    )
    expected = [
        *[
            ("BROKEN", position, "fallback", text)
            for position, text in enumerate(["d", "c", "loss"], start=1)
        ],
        *[("FED", position, "feed", "profit") for position in (1, 2)],
        ("QUIET", 1, "default", "no news today"),
    ]
    for _ in range(2):
        scored_df = site.run(queries.news_sentiment)
        rows = values(
            scored_df,
            "symbol",
            "position",
            "source",
            "headline",
            "sentiment",
            "confidence",
        )
        assert rows == [(*row, *score_with_lexicon(row[3])) for row in expected]
    saved_scores = values(site.open().scores.read(), "id", "scorer", "headline")
    assert saved_scores == [
        (id, *row)
        for id, row in enumerate(history + [("lexicon", row[3]) for row in expected])
    ]


def test_vocabulary_includes_all_words_and_encoding_truncates_to_twenty_tokens(
    spark, tmp_path
):
    long_text = " ".join(f"w{n}" for n in range(25))
    labelled = [
        {"id": 5, "text": "b A"},
        {"id": -1, "text": long_text},
        {"id": 9, "text": "<PAD> a"},
        {"id": 6},
    ]
    headlines = [long_text, "a  NEW b", " ", None]
    scores = [
        {"id": id, "scorer": "lexicon", "headline": text}
        for id, text in enumerate(headlines)
    ]
    site = Site(spark, tmp_path, labelled_headlines=labelled, sentiment_scores=scores)
    expected_vocabulary = ["<PAD>", "<UNK>", *long_text.split(), "b", "a", "<pad>"]
    assert values(site.run(queries.build_vocabulary), "word_id", "word") == list(
        enumerate(expected_vocabulary)
    )
    assert values(
        site.run(queries.encode_headlines),
        "id",
        "token_ids",
        "word_count",
        "unknown_count",
    ) == [
        (0, list(range(2, 22)), 20, 0),
        (1, [28, 1, 27] + [0] * 17, 3, 1),
        *[(id, [0] * 20, 0, 0) for id in (2, 3)],
    ]


def test_model_is_accurate_on_holdout_set_without_label_leakage(
    spark, samples, tmp_path
):
    labelled = pq.read_table(
        samples / "sf0.01" / "labelled_headlines.parquet"
    ).to_pylist()
    labelled += [
        {"id": -1, "text": " ", "label": 1},
        {"id": -2, "text": "unusable label", "label": 3},
    ]
    baseline_df = Site(spark, tmp_path / "true", labelled_headlines=labelled).run(
        queries.headline_model_holdout
    )
    rows = records(baseline_df)
    holdout = {row["id"]: row for row in rows if row["split"] == "test"}
    assert len(rows) == sum(
        row["text"] is not None and row["label"] in (0, 1, 2) for row in labelled
    )
    assert abs(len(holdout) / len(rows) - 0.2) < 2 / len(rows) ** 0.5
    assert (
        sum(row["predicted"] == row["label"] for row in holdout.values()) / len(holdout)
        >= 0.8
    )

    relabelled = [
        {**row, "label": 0} if row["id"] in holdout else row for row in labelled
    ]
    relabelled_df = Site(spark, tmp_path / "false", labelled_headlines=relabelled).run(
        queries.headline_model_holdout
    )
    assert_same_rows(relabelled_df.drop("label"), baseline_df.drop("label"))


def test_rescoring_trains_once_and_is_reproducible_after_model_reload(spark, tmp_path):
    examples = [
        ("sales fall hard", 0),
        ("sales rise fast", 2),
        ("orders fall", 0),
        ("orders rise", 2),
    ] * 5
    labelled = [
        {"id": id, "text": text, "label": label}
        for id, (text, label) in enumerate(examples)
    ]
    headlines = ["Orders  RISE", "orders rise", "sales fall", None]
    base_row = {"scorer": "lexicon", "analyzed_at": NOW}
    scores = [
        {**base_row, "id": id, "headline": text} for id, text in enumerate(headlines)
    ]
    scores += [
        {**base_row, "id": 4, "analyzed_at": ago(days=1)},
        {**base_row, "id": 5, "scorer": "model"},
    ]
    site = Site(spark, tmp_path, labelled_headlines=labelled, sentiment_scores=scores)

    first_df = site.run(queries.headline_rescoring)
    rows = values(
        first_df,
        "sentiment_id",
        "nn_sentiment",
        "nn_confidence",
        *(f"score_{name.lower()}" for name in LABELS),
    )
    assert [row[:2] for row in rows[:3]] == [
        (0, "POSITIVE"),
        (1, "POSITIVE"),
        (2, "NEGATIVE"),
    ]
    assert len(rows) == 4 and rows[0][1:] == rows[1][1:]
    for _, label, confidence, *probabilities in rows:
        assert confidence == max(probabilities) == probabilities[LABELS.index(label)]
        assert sum(probabilities) == pytest.approx(1, abs=0.0002)

    with mock.patch.object(
        HeadlineModel, "fit", side_effect=AssertionError("trained again")
    ):
        second_df = site.run(queries.headline_rescoring, as_of=ago(hours=-1))
        assert_same_rows(second_df.drop("analyzed_at"), first_df.drop("analyzed_at"))
        assert (
            site.run(
                queries.headline_rescoring, only_new=True, as_of=ago(hours=-3)
            ).count()
            == 0
        )
        site.run(queries.build_vocabulary)
        with pytest.raises(AssertionError, match="trained again"):
            site.run(queries.headline_rescoring, as_of=ago(hours=-2))
    scores_df = site.open().scores.read()
    assert values(scores_df, "id") == list(range(14))
    assert Counter(values(scores_df, "scorer")) == {"lexicon": 5, "model": 9}
