-- The lines of user lists that name someone.
SELECT seq, list_id, request AS requested
FROM trimmed_lines
WHERE list_kind = 'users' AND NOT starts_with(request, '#')
