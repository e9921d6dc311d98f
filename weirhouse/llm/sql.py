"""Brute-force DuckDB SQL reference queries. The tests compare the corpus jobs against these exact results."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED_CTE = """
    lowered AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
"""
# Connected components. Expects `links` to contain each edge in both directions.
_COMPONENTS_CTE = """
    reached AS (
        SELECT one, other FROM links
        UNION SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
    ),
    components AS (SELECT one, min(other) AS least FROM reached GROUP BY one)
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE {_LOWERED_CTE},
    split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    shingles AS (
        SELECT DISTINCT doc_id,
            concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
        FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 0)
    ),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.size + b.size - common)
    ),
    {_COMPONENTS_CTE}
    SELECT doc_id, size AS n_shingles, coalesce(least, doc_id) AS component_id, doc_id = component_id AS kept
    FROM sizes LEFT JOIN components ON one = doc_id
"""

EMBEDDING_GROUPS = f"""
    WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
            AND list_bool_or([x != 0 FOR x IN embedding])
    ),
    links AS (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a, usable b
        WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
    ),
    {_COMPONENTS_CTE}
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id AND other != vec_id) AS n_links,
        coalesce(least, vec_id) AS component_id, vec_id = component_id AS kept
    FROM embeddings LEFT JOIN components ON one = vec_id
"""

TEXT_MEASURES = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_EXPR} AS words,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    triples AS (
        SELECT doc_id, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS triple
        FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    ),
    twins AS (SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
    repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(3) steps(step) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
"""

LICENSE_PHRASES = rf"""
    WITH {_LOWERED_CTE},
    split AS (SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    onward AS (
        SELECT doc_id, place,
            concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own, '') AS ahead
        FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    ),
    phrases(phrase, label) AS (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
    ),
    found AS (SELECT doc_id, place, label FROM onward JOIN phrases ON starts_with(ahead, phrase))
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN found USING (doc_id) GROUP BY ALL
"""
