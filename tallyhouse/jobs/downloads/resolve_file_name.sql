SELECT landed_name, staged_name, count(*) AS entries FROM resolve_file_names GROUP BY ALL
