"""DuckDB SQL for the lyric text preprocessing queries."""

from peakcast.plans.lyrics_sql import SONG_PAGES

_N_PAGES = f"(SELECT count(*) FROM ({SONG_PAGES}) WHERE lang = 'en')"

_TOKENS = rf"""
SELECT * FROM (
    SELECT lyric_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT lyric_id, regexp_extract_all(lower(lyrics), '[\pL_]+') AS words FROM ({SONG_PAGES}) WHERE lang = 'en')
)
WHERE len(token) BETWEEN 4 AND 15 AND token[1] <> '_' AND token NOT IN (SELECT token FROM word_forms WHERE is_stop)
"""


def _collect_words_per_page(
    words_sql: str, word_column: str, output_column: str
) -> str:
    return f"""
    SELECT lyric_id, coalesce({output_column}, []) AS {output_column}
    FROM ({SONG_PAGES})
    LEFT JOIN (SELECT lyric_id, list({word_column} ORDER BY place) AS {output_column} FROM ({words_sql}) GROUP BY lyric_id) USING (lyric_id)
    WHERE lang = 'en'
    """


LYRIC_TOKENS = _collect_words_per_page(_TOKENS, "token", "tokens")

NORMALIZED_TERMS = f"""
WITH RECURSIVE rules AS (SELECT *, dense_rank() OVER (ORDER BY step) AS step_no FROM suffix_rules),
stemming AS (
    SELECT token, coalesce(w.lemma, token) AS lemma, coalesce(w.lemma, token) AS stem, n_occurrences, 0::BIGINT AS done
    FROM (SELECT token, count(*) AS n_occurrences FROM ({_TOKENS}) GROUP BY token) LEFT JOIN word_forms w USING (token)
    UNION ALL
    SELECT token, lemma, coalesce(arg_min(left(stem, len(stem) - len(suffix)) || replacement, rule_id), stem),
        n_occurrences, done + 1
    FROM stemming
    LEFT JOIN rules ON step_no = done + 1 AND ends_with(stem, suffix) AND len(stem) - len(suffix) >= min_stem
    WHERE done < (SELECT max(step_no) FROM rules)
    GROUP BY token, lemma, stem, n_occurrences, done
)
SELECT token, lemma, arg_max(stem, done) AS stem, n_occurrences FROM stemming GROUP BY ALL
"""

_STEMS = f"SELECT lyric_id, place, stem AS term FROM ({_TOKENS}) JOIN ({NORMALIZED_TERMS}) USING (token)"
_TERMS = f"SELECT * FROM ({_STEMS}) QUALIFY count(*) OVER (PARTITION BY term) <= 750"

STEM_COUNTS = f"""
SELECT stem AS term, sum(n_occurrences)::BIGINT AS n_occurrences FROM ({NORMALIZED_TERMS}) GROUP BY stem
"""

CORPUS_STOP_WORDS = f"""
SELECT *, row_number() OVER (ORDER BY n_occurrences DESC, term)::INT AS term_rank
FROM ({STEM_COUNTS})
WHERE n_occurrences > 750
"""

PREPROCESSED_CORPUS = f"SELECT *, len(terms)::INT AS n_terms FROM ({_collect_words_per_page(_TERMS, 'term', 'terms')})"

DICTIONARY = f"SELECT term, count(DISTINCT lyric_id) AS df, count(*) AS n_occurrences FROM ({_TERMS}) GROUP BY term"

VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY df DESC, term) - 1)::INT AS term_id, df
FROM ({DICTIONARY})
WHERE df >= 15 AND 2 * df <= {_N_PAGES}
QUALIFY term_id < 100000
"""

_TERM_FREQUENCIES = f"""
SELECT lyric_id, term_id, term, df, count(*) AS tf FROM ({_TERMS}) JOIN ({VOCABULARY}) USING (term) GROUP BY ALL
"""

BAG_OF_WORDS = f"SELECT lyric_id, term_id, term, tf FROM ({_TERM_FREQUENCIES})"

TFIDF_WEIGHTS = f"""
SELECT lyric_id, term_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY lyric_id)) AS weight
FROM (SELECT *, tf * log2({_N_PAGES} / df) AS raw FROM ({_TERM_FREQUENCIES}))
"""
