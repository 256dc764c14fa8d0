"""tallyhouse: a retail sales warehouse built as Spark DataFrame jobs.

Raw point-of-sale extracts are cleaned into a typed staging table, normalized
into entities with deterministic surrogate keys, audited, re-keyed into a star
schema and summarized into dashboard reports.  Every step is a lazy
``DataFrame -> DataFrame`` function, so Catalyst plans whole jobs and the work
is spread over the cluster.
"""

__all__ = ["schemas"]
