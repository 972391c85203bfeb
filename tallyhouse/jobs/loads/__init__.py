"""Jobs that write to warehouse tables, in Parquet or in a SQL database."""
