"""Brute-force DuckDB SQL reference implementations of the corpus queries."""


def _split_words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


_LOWER_CASE_WORDS = _split_words_sql(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_VALID_VECTORS_CTE = """
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
)"""

# Requires a links(a, b) CTE containing each edge in both directions.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT a, least(a, b) FROM links UNION SELECT a, other FROM links JOIN reached ON b = id WHERE other < a
),
classes AS (
    SELECT id, lowest, n_links
    FROM (SELECT id, min(other) AS lowest FROM reached GROUP BY id)
    JOIN (SELECT a AS id, count(*) AS n_links FROM links GROUP BY a) USING (id)
)"""

EMBEDDING_NEIGHBOURS = f"""
WITH {_VALID_VECTORS_CTE},
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id != y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.98 END
),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(lowest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN classes ON id = vec_id
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y ON x.run = y.run AND x.doc_id != y.doc_id
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) LEFT JOIN classes ON id = doc_id
"""

PASSAGE_REMOVAL = f"""
WITH texts AS (SELECT doc_id, {_split_words_sql("text")} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM placed
),
judged AS (SELECT * EXCLUDE (run), place + 34 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

# Bitwise CRC-32 of the doc_id string; 3988292384 is the reversed CRC-32 polynomial.
_ID_CHECKSUM = """xor(4294967295, list_reduce(
    list_prepend(4294967295, flatten([[(ascii(d) >> n) & 1 FOR n IN range(8)] FOR d IN split(doc_id::VARCHAR, '')])),
    lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384)
))"""

WORD_COUNT_SCORES = f"""
WITH texts AS (SELECT doc_id, {_ID_CHECKSUM} % 10 = 0 AS held_out, {_LOWER_CASE_WORDS} AS words FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
