"""Brute-force DuckDB reference SQL over the ``documents`` table, used to test the text queries."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS = f"regexp_extract_all({_TEXT}, {_WORD_PATTERN})"
_LOWER_WORDS = f"regexp_extract_all(translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN})"

WORDS_OUTSIDE_REPEATED_WINDOWS = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (SELECT doc_id, unnest(range(1, len(words) - 33)) AS place,
                   unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
            FROM texts),
repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
         FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingled AS (SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
                                           FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS own
             FROM texts),
entries AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM shingled),
links AS (SELECT x.doc_id AS a, y.doc_id AS b FROM entries x JOIN entries y USING (shingle)
          GROUP BY 1, 2, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, len(own) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

TEXT_METRICS = f"""
WITH texts AS (SELECT doc_id, {_TEXT} AS whole, {_WORDS} AS words,
                      [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
               FROM documents),
windows AS (SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                   unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS passage
            FROM texts),
repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS repeated FROM repeats, range(3) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# DuckDB has no CRC-32 function, so this query expects a precomputed ``held_out`` column in ``documents``.
SCORES_BY_TOKEN_COUNTS = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, '')) AS token FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY 1),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""
