"""blotter: a Spark-native incident-report warehouse.

Validates feed files, loads a typed raw table, stages one row per report,
builds a star schema with hashed surrogate keys, keeps it current through
incremental strategies and type-2 history tables, and checks every layer.
"""

__version__ = "0.1.0"
