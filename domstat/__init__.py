"""Cleaning and analysis of building-registry data on Spark.

The package turns dirty registry extracts (typed rows, raw CSV lines or a
change feed) into a typed, house_id-ordered buildings table and answers the
usual questions about it: year statistics, top regions and towns, area
extremes, period histograms, data-quality profiles and sketches.

Layout:

* ``domstat.functions``  -- ``Column -> Column`` building blocks (years,
  numbers, periods).
* ``domstat.operators``  -- ``DataFrame -> DataFrame`` transformations
  (cleaning, reports, profiles, change-feed logic, sketches, grouping).
* ``domstat.sources``    -- readers and writers (Parquet inputs, CSV,
  extract lines, catalog tables, JDBC).
* ``domstat.plans``      -- whole jobs that read inputs by path, run the
  operators and write tables.
* ``domstat.streaming``  -- Structured Streaming versions of the jobs.
"""

from domstat.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

__all__ = ["CLEAN_COLUMNS", "CLEAN_SCHEMA", "RAW_COLUMNS", "RAW_SCHEMA"]
