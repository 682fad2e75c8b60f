"""DuckDB reference SQL for the text queries. Table ``stop_words`` holds Spark's English list."""

POSTS = """
WITH documents AS MATERIALIZED (
    SELECT line_id, CASE WHEN json_valid(json_line) THEN json_line END::JSON AS doc FROM post_lines)
SELECT try_cast(json_extract_string(doc, '$.id') AS BIGINT) AS post_id,
    json_extract_string(doc, '$.user.screen_name') AS screen_name,
    json_extract_string(doc, '$.full_text') AS post_text
FROM documents WHERE json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_id) = 1
"""

# Defines the CTEs ``posts``, ``tokens``, ``vocabulary`` and ``weights`` for the query that follows.
WITH_TERMS = rf"""
WITH posts AS MATERIALIZED ({POSTS}),
words AS (
    SELECT post_id, regexp_split_to_array(lower(post_text), '[ \t\n\v\f\r]') AS parts FROM posts),
tokens AS MATERIALIZED (
    SELECT *
    FROM (SELECT post_id, unnest(parts) AS term, generate_subscripts(parts, 1) AS place FROM words)
    WHERE term <> '' AND term NOT IN (SELECT word FROM stop_words)),
vocabulary AS MATERIALIZED (
    SELECT term, (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INT AS term_index,
        total_count, doc_count, ln(((SELECT count(*) FROM posts) + 1) / (doc_count + 1)) AS idf
    FROM (SELECT term, count(*) AS total_count, count(DISTINCT post_id) AS doc_count
        FROM tokens GROUP BY term HAVING doc_count >= 10)
    QUALIFY term_index < 5000),
weights AS (
    SELECT post_id, term, term_index, count(*)::INT AS term_count, count(*) * idf AS tf_idf
    FROM tokens JOIN vocabulary USING (term) GROUP BY post_id, term, term_index, idf)
"""

VOCABULARY = f"{WITH_TERMS} SELECT * FROM vocabulary"
TERM_WEIGHTS = f"{WITH_TERMS} SELECT * FROM weights"
