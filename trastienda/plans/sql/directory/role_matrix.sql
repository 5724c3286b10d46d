WITH holders AS (
    SELECT *,
           list_transform(role_names, lambda name: regexp_replace(name, '[ .]', '_', 'g')) AS held
    FROM audited_users
), headings AS (
    SELECT coalesce(list(DISTINCT name ORDER BY name), ['Sin_Roles_Encontrados']) AS names
    FROM (SELECT unnest(held) AS name FROM holders)
), cells AS (
    SELECT *, generate_subscripts(names, 1) AS column_no, unnest(names) AS role_column
    FROM (SELECT *, (SELECT names FROM headings) AS names FROM holders)
)
SELECT seq, CAST(column_no AS INT) AS column_no, usuario, estatus, total_roles, role_column,
       if(estatus = 'Existe', if(list_contains(held, role_column), '✓', ''), estatus) AS cell
FROM cells
