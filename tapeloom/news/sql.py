"""Reference DuckDB SQL for the news queries over the input tables. Tests compare the Spark jobs' output against it."""

from tapeloom.news.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS


def _words(text_col: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text_col}, '')), '[^\s\v\x{{85}}\p{{Z}}]+')"


LEXICON_SCORES = f"""
WITH counts AS (
    SELECT id, len(list_intersect({_words("text")}, {list(POSITIVE_WORDS)})) AS p,
           len(list_intersect({_words("text")}, {list(NEGATIVE_WORDS)})) AS n, greatest(p, n) / (p + n + 0.1) AS share
    FROM labelled_headlines)
SELECT id, CASE WHEN p > n THEN 'POSITIVE' WHEN p < n THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment,
       IF(p = n, 0.33, IF(n > p, share, 1 - share))::DECIMAL(6,4) AS score_neg,
       IF(p = n, 0.34, 0)::DECIMAL(6,4) AS score_neu,
       IF(p = n, 0.33, IF(p > n, share, 1 - share))::DECIMAL(6,4) AS score_pos,
       IF(p = n, 0.5, share)::DECIMAL(6,4) AS confidence
FROM counts
"""

VOCABULARY = f"""
WITH occurrences AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT id, {_words("text")} AS words FROM labelled_headlines))
SELECT word, 1 + row_number() OVER (ORDER BY min([id, place])) AS word_id FROM occurrences GROUP BY word
UNION ALL VALUES ('<PAD>', 0), ('<UNK>', 1)
"""

ENCODED_HEADLINES = f"""
WITH slots AS (
    SELECT id, place, words[place] AS word
    FROM (SELECT id, {_words("headline")} AS words, unnest(range(1, 21)) AS place
          FROM sentiment_scores WHERE scorer = 'lexicon'))
SELECT id, list(IF(word IS NULL, 0, coalesce(word_id, 1)) ORDER BY place) AS token_ids, count(word)::INT AS word_count,
       (count(word) - count(word_id))::INT AS unknown_count
FROM slots LEFT JOIN ({VOCABULARY}) USING (word)
GROUP BY id
"""
