"""Brute-force DuckDB reference implementations of some of the corpus queries."""

from tidystay.llm.license_templates import NOTICES, PHRASES

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_DELIMITED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
)
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

_CONNECTED_COMPONENTS_CTE = """reached(id, root) AS (
    SELECT one, other FROM links UNION SELECT id, other FROM reached JOIN links ON one = root),
roots AS (SELECT id, min(root) AS root FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WHITESPACE_DELIMITED_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, len(words) - least(len(words), 5) + 2) IF len(words) > 0]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id, component_id = doc_id AS kept
FROM sets LEFT JOIN roots ON id = doc_id"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

_TEMPLATES = ", ".join(
    f"('{label}', '{text}', {templates is PHRASES})"
    for templates in (PHRASES, NOTICES)
    for label, text in templates
)

DOCUMENT_LICENSES = f"""
WITH texts AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
templates AS (
    SELECT label, is_phrase, {_NORMALISED_WORDS} AS wording FROM (VALUES {_TEMPLATES}) given(label, text, is_phrase)),
places AS (
    SELECT doc_id, label, unnest([n FOR n IN range(len(words)) IF words[n + 1:n + len(wording)] = wording]) AS place
    FROM texts, templates WHERE is_phrase AND list_has_all(words, wording)),
blocks AS (
    SELECT doc_id, unnest([words[n + 1:n + 2 * stride] FOR n IN range(0, len(words), stride)]) AS block
    FROM texts, (SELECT max(len(wording)) AS stride FROM templates)),
matches AS (
    SELECT doc_id, label, place, 1 AS containment FROM places
    UNION ALL
    SELECT doc_id, label, NULL, len(list_intersect(block, wording)) / len(list_distinct(wording)) AS containment
    FROM blocks, templates WHERE NOT is_phrase AND containment >= 0.9)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place IS NOT NULL), '') AS base_labels,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
    coalesce(max(containment), 0)::DOUBLE AS score
FROM texts LEFT JOIN matches USING (doc_id) GROUP BY doc_id, n_words"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE sound AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM sound a, sound b
    WHERE a.vec_id != b.vec_id
        AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN roots ON id = vec_id"""
