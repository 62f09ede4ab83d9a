"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL, used as test oracles."""

_WORDS = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_WORDS},
shingles AS (
    SELECT DISTINCT doc_id, translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))])
        FROM words WHERE len(words) > 0
    ) AS listed (doc_id, shingle)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM words
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

QUALITY_LEDGER = rf"""
WITH {_WORDS},
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS i,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM words
),
repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps (step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([word FOR word IN words IF regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')]) AS n_letter_words,
        len([word FOR word IN words IF regexp_full_match(word, '[^a-z]*[A-Z][^a-z]*')]) AS n_upper_words,
        len(regexp_extract_all(text, '[0-9]')) AS n_digits
    FROM words LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *,
        n_words < 50 AS few,
        100 * n_repeat_words > 50 * n_words AS repetitive,
        word_chars NOT BETWEEN 3 * n_words AND 12 * n_words AS odd,
        10 * n_symbols > n_words AS symbolic,
        10 * n_dup_lines > 3 * n_lines AS echoing,
        5 * n_letter_words < 4 * n_words AS unlettered,
        2 * n_upper_words > n_words AS shouting,
        10 * n_digits > 3 * word_chars AS numerical
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    few OR repetitive AS base_failed,
    NOT (base_failed OR symbolic OR unlettered OR shouting) AND odd::INT + echoing::INT + numerical::INT <= 1 AS kept,
    few::BIGINT + 2 * repetitive::INT + 4 * odd::INT + 8 * symbolic::INT + 16 * echoing::INT + 32 * unlettered::INT
        + 64 * shouting::INT + 128 * numerical::INT AS failure_bits,
    2 AS policy_version, n_lines, n_letter_words, n_upper_words, n_digits
FROM judged
"""

REPEATED_PASSAGES = f"""
WITH {_WORDS},
windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS i,
        unnest([md5(array_to_string(words[i + 1:i + 50], ' ')) FOR i IN range(len(words) - 49)]) AS passage
    FROM words
),
removed AS (
    SELECT DISTINCT doc_id, i + step AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)), range(50) AS steps (step)
),
spans AS (
    SELECT doc_id, min(place) AS first, max(place) + 1 AS stop
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed)
    GROUP BY doc_id, run
),
losses AS (
    SELECT doc_id, sum(stop - first) AS n_removed, list({{'start': first, 'end': stop}} ORDER BY first) AS removed_spans
    FROM spans GROUP BY doc_id
),
kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256, coalesce(removed_spans, []) AS removed_spans
FROM words LEFT JOIN losses USING (doc_id) LEFT JOIN kept USING (doc_id)
"""
