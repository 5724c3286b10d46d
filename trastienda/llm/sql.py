"""Reference implementation of the BM25 search query in DuckDB SQL, used as a test oracle.

It scores every query-document pair, which is easy to verify but does not scale.
"""

BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS text_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), * FROM (SELECT DISTINCT item_id, text FROM benchmark)
), counts AS (
    SELECT side, text_no, id, term, count(*) AS tf
    FROM (
        SELECT side, text_no, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT text_no, id, term, tf,
           count(DISTINCT text_no) OVER () AS n_documents,
           count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY text_no) AS length,
           sum(tf) OVER () AS n_terms
    FROM counts
    WHERE side = 'document'
), scores AS (
    SELECT asked.text_no AS item_no, asked.id AS item_id, held.text_no, held.id AS doc_id,
           CAST(sum(
               asked.tf
               * CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1))) AS BIGINT)
               * (1000000000 * held.tf
                  // (1000 * held.tf + 8 * (25 + 75 * length * n_documents // n_terms)))
           ) AS BIGINT) AS score
    FROM counts AS asked JOIN postings AS held USING (term)
    WHERE side = 'item'
    GROUP BY ALL
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
