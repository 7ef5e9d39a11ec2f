"""Reading sources with declared schemas, and the table formats jobs write: day-partitioned staging tables,
published snapshots, progress logs and CSV files."""
