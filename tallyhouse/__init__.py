"""tallyhouse: a Spark library for loading a sales data warehouse.

It extracts changed rows of operational tables by time window, stages them with
audit columns in day partitions that are safe to rerun, maintains a type-2
product dimension with stable surrogate keys, backfills many days in one pass,
checks data quality, and generates reproducible orders and product releases in
bulk. Everything is expressed with DataFrame operations so that Spark plans,
partitions and shuffles the work.
"""

__version__ = "0.1.0"
