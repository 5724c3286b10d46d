SELECT bucket_name, listed_on, object_name, object_no,
       coalesce(entry ->> 'size', 'unknown') AS size_text,
       coalesce(entry ->> 'contentType', 'unknown') AS content_type,
       coalesce(entry ->> 'updated', 'unknown') AS updated,
       coalesce(entry ->> 'generation', 'unknown') AS generation
FROM listed_objects
