SELECT bucket_name, listed_on, CAST(object_no AS INT) AS object_no, object_name,
       bucket_name || '/o/'
           || replace(replace(replace(url_encode(object_name), '%20', '+'), '%2A', '*'), '~', '%7E')
           AS object_path
FROM listed_objects
WHERE object_no <= 10
