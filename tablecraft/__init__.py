"""tablecraft: everyday data-engineering jobs as Spark DataFrame plans.

Subpackages:

- ``sources``: readers and writers (CSV, JSON arrays, Parquet, text, tables).
- ``functions``: column functions (text, dates, numbers, arrays, maps).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, profiling,
  ordering, joins and set operations, constraints, vectors, user functions).
- ``plans``: the end-to-end batch jobs built from them.
- ``streaming``: incremental jobs on Structured Streaming.
"""

__version__ = "0.1.0"
