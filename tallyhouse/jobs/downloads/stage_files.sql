SELECT e.book_id, staged_name, seq, src_path,
    octet_length(content) AS size_bytes,
    md5(content) AS content_md5,
    EXISTS (
        SELECT * FROM workbooks r
        WHERE r.area = 'raw' AND r.book_id = e.book_id AND r.file_name = e.staged_name
    ) AS replaces
FROM latest_file_per_target e JOIN workbooks ON path = src_path
