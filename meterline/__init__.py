"""meterline: taxi trip analytics on PySpark.

Lands and cleans monthly trip files, builds and audits a snowflake warehouse,
answers dashboard and exploration reports, maps coordinates to zones, and
trains, tunes and applies a fare model with MLlib. Every job is a composition
of DataFrame operations that Catalyst plans and Spark runs in parallel.
"""

__all__ = ["session", "schemas"]
