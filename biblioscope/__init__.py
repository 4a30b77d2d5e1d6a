"""biblioscope: scientific-publication metadata analytics on Spark.

The package turns stored search-result pages into publication records,
validates, normalises and deduplicates them against a publication store,
computes dashboard reports and loads a star-schema warehouse.  Every
operator is a function from DataFrames to a DataFrame, so jobs compose with
``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
