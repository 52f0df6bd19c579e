"""matchbook: record reconciliation on Spark.

Builds point-in-time snapshots of a system of record, matches partner feed records
to them through tiered keys and progressive narrowing, reports field-level
discrepancies, publishes loads behind data-quality gates and keeps inputs current
from change-data-capture streams.  Every step is a DataFrame operator.
"""

__version__ = "0.1.0"
