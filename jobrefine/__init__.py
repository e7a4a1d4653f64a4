"""Job-postings analytics on Spark.

The package turns captured source responses into landed raw records, refines
the raw layer into a trusted snapshot (latest valid version of every posting)
with a quarantine of rejected rows, loads a star schema, and answers the read
queries and reports over those tables.  Every operator is a function from
DataFrames to a DataFrame; only the jobs in :mod:`jobrefine.plans` trigger
actions and write files.
"""

__all__ = ["schemas", "rules"]
