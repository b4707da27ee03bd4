"""Queries that apply the operators to the stored text tables. Each takes (spark, data_dir).

A query has an accompanying `<name>.sql` file if DuckDB SQL can express its full result. If SQL can
express only part of the result, the file is named after the part it computes.
"""
