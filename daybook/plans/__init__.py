"""Jobs and queries, organised by domain.

In each domain, ``records`` defines the cleaning rules and tables, ``reports`` the analyses of cleaned data,
and ``jobs`` the pipelines from CSV to stored table and export. ``queries`` binds these to the datasets in a data
directory as functions of ``(spark, data_dir)``. Equivalent DuckDB SQL is defined alongside the queries,
and the tests use it as the reference for their results.
"""
