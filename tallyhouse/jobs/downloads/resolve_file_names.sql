SELECT seq, md5(url) AS url_key,
    coalesce(nullif(suggested_name, ''), 'export_' || md5(url) || '_' || export_index || '.xlsx')
        AS landed_name,
    coalesce(nullif(rename_to, ''), string_split(nullif(src_path, ''), '/')[-1]) AS staged_name,
    regexp_replace(label, '[^\pL\pN_]', '_', 'g') AS safe_label
FROM downloads
