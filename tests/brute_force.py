"""Pure Python reference implementations for logic that cannot be expressed in SQL."""

from xml.etree import ElementTree

from tapeloom.news.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS


def parse_headlines(xml: str | None) -> list[str]:
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return []
    titles = [item.find("title") for item in root.findall("channel/item")]
    return (
        ["".join(title.itertext()) for title in titles[:5]]
        if root.tag == "rss" and None not in titles
        else []
    )


def score_with_lexicon(headline: str) -> tuple[str, float]:
    """Return the headline's sentiment label and confidence."""
    positive_count, negative_count = (
        sum(word in headline.lower().split() for word in words)
        for words in (POSITIVE_WORDS, NEGATIVE_WORDS)
    )
    if positive_count == negative_count:
        return "NEUTRAL", 0.5
    return "POSITIVE" if positive_count > negative_count else "NEGATIVE", round(
        max(positive_count, negative_count) / (positive_count + negative_count + 0.1), 4
    )
