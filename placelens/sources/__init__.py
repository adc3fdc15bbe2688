"""Reading and writing: raw feeds, landed files, mapping documents, Parquet
tables and the relational export."""
