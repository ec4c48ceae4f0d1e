"""DuckDB reference queries for the corpus jobs with exact results. They expect a ``documents`` view with unique ids."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATE_GROUPS = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(text=_LOWER_CASED)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingles
    FROM split
),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM elements a JOIN elements b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
),
components AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest(list_transform(range(1, len(words) - 18), lambda i: array_to_string(words[i:i + 19], ' '))) AS run
    FROM split
),
repeats AS (SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
