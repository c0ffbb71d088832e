"""tablekit: everyday table work on Spark.

Cleaning and upserting delivered rate files, keeping table snapshots and
versioned tables, searching file and document collections, counting words,
storage-cost, growth and distribution metrics, and training and scoring tree
classifiers. Every operator is a function from DataFrames to a DataFrame (or
from Columns to a Column), so jobs compose with ``DataFrame.transform`` and
Catalyst plans them as one query.
"""

__version__ = "0.1.0"
