"""Spark-native engine for commodity price and index time series.

The package turns publisher extracts (coded observations with attribute
metadata, and decoded spreadsheet cells) into one harmonised panel, adds
year-over-year change and base-year indices, compares the two publishers and
averages by year, expands weighted index trees and reports data-quality
problems.  Every operator is a function from DataFrames
to a DataFrame (or a Column), so it composes with ``DataFrame.transform`` and
leaves planning to Catalyst.

Subpackages:

* ``functions``  - column expressions (period labels, value cleaning, units)
* ``operators``  - table operators (filters, reshaping, joins, measures,
  publisher comparison, hierarchies, sheet decoding, checks)
* ``sources``    - readers and writers (CSV, parquet tables, workbooks,
  extract snapshots, dashboard publishing)
* ``plans``      - end-to-end jobs that read the input tables and return the
  finished result
* ``streaming``  - incremental ingestion of observation extracts
"""

__version__ = "0.1.0"
