"""strata: layered ETL on Spark.

Raw records move through bronze (stamped copies), silver (cleaned, checked), gold (aggregated
metrics) and reporting (published copies). The library offers those layer jobs plus the pieces
they are built from: column rules, expectations, keyed merges, deduplication, high-water-mark
loads, table writers with schema evolution, compaction, and streaming versions of the loads.
"""

__version__ = "0.1.0"
