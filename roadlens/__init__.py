"""Road-crash analytics on Apache Spark.

Every query and job takes a Spark session and a table source (see
:mod:`roadlens.sources.tables`) and returns a DataFrame. :mod:`roadlens.catalog` lists them.
"""

__version__ = "0.1.0"
