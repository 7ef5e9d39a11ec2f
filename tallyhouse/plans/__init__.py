"""Jobs composed from the operators: staging loads, dimension loads, generators, releases and reports.

Each module has general functions that take DataFrames, tables and parameters
(``stage_day``, ``backfill``, ``ProductDimension.load_day``, ``generate_orders``,
``release_products`` ...) and, at its end, example runs that take
``(spark, source_dir)``: they read the source tables from ``source_dir``, run
one complete job with fixed example parameters into a fresh folder under the
shared work root, and return the resulting table as a DataFrame.
"""
