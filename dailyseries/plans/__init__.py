"""End-to-end jobs over a folder of feed tables.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame. Jobs that must store collections do so in a fresh folder
below ``spark.checkpoint.dir`` unless a store is passed. Modules also carry
DuckDB SQL that states what each job returns, used to test it.
"""
