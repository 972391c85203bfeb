SELECT book_id, staged_name, seq, run_id, src_path
FROM downloads JOIN resolve_file_names USING (seq)
WHERE src_path <> '' AND src_path IN (SELECT path FROM workbooks)
