"""Order processing jobs, composed from sources, operators and sinks.

Each job takes a SparkSession and its ``sources``: a directory of Parquet tables, or an
``OrderSources`` that may mix files and databases. Constants ending in ``_SQL`` hold the DuckDB
reference query for the job of the same name; the tests compare their results.
"""
