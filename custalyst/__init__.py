"""custalyst: batch and streaming customer analytics on Apache Spark.

The library reads a retail chain's customer exports (raw comma-separated
lines and typed profile rows), its web-shop visit log and its marketing
contact records, cleans them with Spark's built-in column functions and
computes spend rankings, conversion rates, data-quality reports, version
histories, sketches and simple models.  Every job is a lazy DataFrame
plan; the few steps that must write (text reports, tables, streams) take
their output folder from the caller or from the session's shared
checkpoint folder.
"""

__version__ = "0.1.0"
