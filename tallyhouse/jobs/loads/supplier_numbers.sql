SELECT "index", count(*) AS stored_rows FROM dim_supplier GROUP BY ALL
