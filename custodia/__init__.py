"""Governed, layered sales warehouse on Apache Spark.

The package loads CSV uploads into a staging layer, derives a day-partitioned,
region-clustered fact table with exact money arithmetic, serves regional and
summary reports from it, and governs reads with per-layer grants and row-level
policies that are ordinary tables applied through DataFrame operations.
"""

from custodia.errors import AccessDeniedError, PolicyDefinitionError

__all__ = ["AccessDeniedError", "PolicyDefinitionError"]
