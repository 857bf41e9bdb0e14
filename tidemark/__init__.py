"""tidemark: Spark jobs for forum-comment sentiment and stock-chart price series.

The package turns raw forum comments into scored, class-balanced training sets,
trains and evaluates a sentiment classifier with Spark ML, and flattens stored
market-chart responses into price histories and chart-ready tables.  Every job
is a DataFrame plan: built-in column expressions, broadcast joins of bounded
lookup tables, and shuffles keyed by the columns the result is grouped on.
"""

__version__ = "0.1.0"
