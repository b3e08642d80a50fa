"""linkmart: catalogue analytics and linked-record jobs on Spark DataFrames.

Subpackages:

- ``functions``: column expressions (text, dates, percentages, name keys).
- ``operators``: DataFrame-to-DataFrame operators (joins, analytics, constraints,
  graph patterns, record linkage).
- ``sources``: readers and writers (typed tables, delimited text, JSON documents,
  range layouts, versioned table publishing).
- ``plans``: end-to-end jobs over the catalogue tables, one module per domain.
- ``streaming``: Structured Streaming jobs over ticket scans.
"""

__version__ = "0.1.0"
