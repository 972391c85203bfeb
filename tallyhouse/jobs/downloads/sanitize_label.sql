SELECT label, count(*) AS entries, safe_label
FROM downloads JOIN resolve_file_names USING (seq)
GROUP BY ALL
