"""Brute-force reference results for the corpus queries that can be expressed in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _build_window_ctes(width: int) -> str:
    return f"""
    split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - {width} + 2)) AS start,
            unnest([array_to_string(words[i:i + {width} - 1], ' ')
                FOR i IN range(1, len(words) - {width} + 2)]) AS phrase
        FROM split)"""


WORDS_WITHOUT_REPEATED_PASSAGES = f"""
WITH {_build_window_ctes(50)},
repeated AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

QUALITY_COUNTS = rf"""
WITH {_build_window_ctes(8)},
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""
