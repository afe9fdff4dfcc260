"""Product analytics and data-quality monitoring for an e-commerce event log, built on Spark.

Events flow ``raw log -> staging -> marts and quality tables -> dashboards``. Packages, from
the lowest layer to the highest:

* ``functions``: column expressions for timestamps, exact ratios and event metrics.
* ``sources``: explicit schemas, input readers and tables with atomic commits.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``plans``: batch jobs that run operators and write their results.
* ``streaming``: Structured Streaming jobs that keep the same tables up to date.
* ``queries``: predefined queries that run the layers above on a directory of input tables.
* ``commands`` and ``cli``: the command-line interface for jobs and queries.
* ``llm``: text preprocessing for LLM training. Optional; no other package imports it.
"""

__version__ = "0.1.0"
