"""tidemark: change-data-capture, lake, lookup, generator and Protobuf jobs on Spark.

Every job is a function from DataFrames (or table paths) to DataFrames, built
from Spark SQL expressions so that Catalyst plans it and the same code serves
batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
