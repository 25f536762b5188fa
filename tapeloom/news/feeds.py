"""Extract headlines from fetched RSS documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.columns import evaluate_once
from tapeloom.news import markup
from tapeloom.operators.topk import deduplicate, top_n

HEADLINES_PER_FEED = 5
FALLBACK_HEADLINES = 3
DEFAULT_HEADLINE = "no news today"

_CHANNELS = "channel array<struct<item: array<struct<title: array<string>>>>>"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_feed_titles(feeds: DataFrame, limit: int = HEADLINES_PER_FEED) -> DataFrame:
    """Replace each feed's ``xml`` with the ``titles`` of its first ``limit`` items, or null if the feed is invalid.

    A feed is invalid if it is not a single well-formed RSS document, has no items, or has an item without a title.
    """
    document = markup.strip_doctype(F.regexp_replace("xml", _BYTE_ORDER_MARK, ""))
    items_df = feeds.withColumn("xml", evaluate_once(document)).withColumn(
        "_items", evaluate_once(_items(F.col("xml")))
    )
    is_valid = (
        "size(_items) > 0 AND forall(_items, item -> get(item.title, 0) IS NOT NULL)"
    )
    titles_sql = f"IF({is_valid}, transform(slice(_items, 1, {limit:d}), item -> get(item.title, 0)), NULL)"
    return items_df.selectExpr("* EXCEPT (xml, _items)", f"{titles_sql} AS titles")


def extract_headlines(feeds: DataFrame, limit: int = HEADLINES_PER_FEED) -> DataFrame:
    """Return one row per feed and ``headline``, with its 1-based ``position``. Invalid feeds are silently skipped."""
    return _explode_titles(parse_feed_titles(feeds, limit))


def get_current_headlines(
    symbols: DataFrame,
    feeds: DataFrame,
    scores: DataFrame,
    default: str = DEFAULT_HEADLINE,
) -> DataFrame:
    """Return headlines for each given symbol from the first non-empty ``source``.

    In priority order: its latest ``feed``, its latest scored headlines as a ``fallback``, and one ``default`` headline.
    """
    latest_feeds_df = deduplicate(
        feeds, ["symbol"], [F.desc("fetched_at"), F.desc("feed_id")]
    )
    feed_titles_df = parse_feed_titles(
        latest_feeds_df.select("symbol", "xml")
    ).withColumnRenamed("titles", "fetched")
    lexicon_scores_df = scores.filter("scorer = 'lexicon' AND headline IS NOT NULL")
    fallback_df = (
        top_n(lexicon_scores_df, ["symbol"], [F.desc("id")], FALLBACK_HEADLINES)
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, headline))).headline AS earlier"
            )
        )
    )
    joined_df = symbols.join(feed_titles_df, "symbol", "left").join(
        fallback_df, "symbol", "left"
    )
    source_sql = "CASE WHEN fetched IS NOT NULL THEN 'feed' WHEN earlier IS NOT NULL THEN 'fallback' ELSE 'default' END"
    titles = F.coalesce("fetched", "earlier", F.array(F.lit(default)))
    return _explode_titles(
        joined_df.select(
            "symbol", F.expr(source_sql).alias("source"), titles.alias("titles")
        )
    )


def _items(document: Column) -> Column:
    """Parse the items of an RSS document, checking the root tag and trailing content since Spark's parser does not."""

    def parse_items(xml: Column) -> Column:
        parsed = F.from_xml(xml, _CHANNELS, {"ignoreSurroundingSpaces": "false"})
        return F.flatten(F.array_compact(parsed["channel"]["item"]))

    elements = F.regexp_replace(document, f"(?s){markup.UNPARSED_SECTION}", "")
    has_single_rss_root = elements.rlike(r"\A\s*<rss[\s>]") & ~elements.rlike(
        r"</rss\s*>\s*\S"
    )
    # Stripping tags could make malformed XML parseable, so the original document must parse too.
    plain_text_items = F.when(
        parse_items(document).isNotNull(),
        parse_items(markup.strip_title_markup(document)),
    )
    return F.when(
        has_single_rss_root,
        F.when(markup.has_markup_in_titles(document), plain_text_items).otherwise(
            parse_items(document)
        ),
    )


def _explode_titles(df: DataFrame) -> DataFrame:
    exploded_df = df.selectExpr(
        "* EXCEPT (titles)", "posexplode(titles) AS (position, headline)"
    )
    return exploded_df.withColumn("position", F.expr("position + 1"))
