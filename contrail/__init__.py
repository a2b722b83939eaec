"""contrail: a Spark-native flight warehouse.

Raw flight drops, an airline lookup and an airport lookup arrive as dirty text.
contrail loads them into bronze tables, types and deduplicates them into
silver, builds a gold snowflake of one fact and six dimensions, and runs
quality audits and analyses on top. Every step is a DataFrame transformation
that Spark plans and distributes; nothing is collected to the driver.

Subpackages:
  functions  column expressions (parsing, text, dates, keys, geography)
  operators  generic DataFrame -> DataFrame building blocks
  sources    readers, table publishing and the warehouse layout
  plans      the named jobs of the flights warehouse and its reports
  streaming  Structured Streaming versions of the ingest and analyses
"""

__version__ = "0.1.0"
