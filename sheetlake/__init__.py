"""sheetlake: turn sectioned, multi-period ranking reports into analytics tables with Spark.

The package reads delivered report workbooks (as decoded sheet rows) and pipe-delimited
report files, reshapes them from wide to long, moves them through the raw (WORKLOAD),
LANDING, CURATED and FUNCTIONAL lake zones, and publishes a fact table with two
dimensions to the Spark catalog.

Layout:
    functions/  column expressions: missing-value markers, exact decimal measures, labels
    sources/    readers for delivered tables, sheet grids and pipe-delimited text
    operators/  DataFrame -> DataFrame building blocks (grid reshaping, star, checks, ...)
    plans/      jobs that compose sources, operators and sinks; each takes the folder of
                delivered tables and returns a DataFrame
    streaming/  Structured Streaming jobs driven by the delivery-notice log
"""

__version__ = "0.1.0"
