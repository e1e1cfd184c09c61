"""encore: sales and customer analytics for an online music store, on Spark.

Operators take a :class:`encore.sources.Store` bundle of DataFrames and
return lazy DataFrames built from Spark's built-in expressions, so the same
code runs on a laptop and on a cluster.
"""

from encore.sources import Store, load_store

__all__ = ["Store", "load_store"]
