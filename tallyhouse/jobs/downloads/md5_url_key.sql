SELECT url, count(*) AS entries, md5(url) AS url_key FROM downloads GROUP BY ALL
