"""Input readers for catalogue CSVs, record pages, rule tables, listings and Parquet files with schema drift."""
