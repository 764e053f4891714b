"""Reading and storing tables: Parquet folders, CSV uploads and relational databases."""
