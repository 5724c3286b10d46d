-- Every readable body as JSON, by its kind and the ID of its response or page.
SELECT kind, id, doc
FROM (
    SELECT DISTINCT kind, id, TRY_CAST(body AS JSON) AS doc
    FROM (
        SELECT 'order' AS kind, response_id AS id, body FROM order_responses
        UNION ALL SELECT 'payment', response_id, body FROM payment_responses
        UNION ALL SELECT 'user', response_id, body FROM user_responses
        UNION ALL SELECT page_kind, page_id, body FROM directory_pages
        UNION ALL SELECT 'listing', page_id, body FROM object_listings
    )
) AS parsed
WHERE json_type(doc) = 'OBJECT' AND NOT EXISTS (
    SELECT 1
    FROM json_tree(doc) AS node
    JOIN field_types ON field_types.path = regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g')
    WHERE field_types.kind = parsed.kind
      AND if(wanted = 'TEXT', node.type IN ('OBJECT', 'ARRAY'), node.type NOT IN (wanted, 'NULL'))
)
