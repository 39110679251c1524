"""tankobon: media-catalog analytics on Spark.

The package turns landed catalog documents and raw web pages into a clean star
schema, keeps stores current with repeatable merges, and builds popularity
marts, searches, run reports and data tests on top, all as DataFrame jobs.

Layout:

* ``sources``   - declared schemas, collection readers, CSV seeds, the raw lake.
* ``functions`` - column expressions: text scrubs, time and number readers,
  language and view-count rules, a small HTML tree helper for page parsers.
* ``operators`` - DataFrame-in, DataFrame-out building blocks (star tables,
  marts, merges, searches, extraction from pages, data tests).
* ``plans``     - whole jobs over a folder of tables, one function per job,
  each taking ``(spark, root)``.
* ``streaming`` - the same merges and measures run as Structured Streaming.
"""

__all__ = ["session"]
