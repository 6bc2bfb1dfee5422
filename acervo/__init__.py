"""acervo: search and analytics over court-decision collections on Apache Spark.

The package turns landed JSON and ZIP files into a keyed decision table, derives
positional term tables from it, answers accent-insensitive boolean, phrase,
prefix and proximity searches ranked by BM25, counts results by facet and
formats legal citations.  Every operation is a function from DataFrames to a
DataFrame, so Catalyst plans and distributes the work.

Sub-packages:

* ``functions`` - Column expressions (token folding, LIKE-style filters,
  citation pieces, JSON list text).
* ``sources``   - readers for stored tables, catalogue listings and landed files.
* ``operators`` - DataFrame operators: search, ranking, facets, index tables,
  ingest steps, record views, similarity and approximate statistics.
* ``plans``     - complete jobs over a folder of tables, one per use case.
* ``streaming`` - Structured Streaming versions of the ingest and index jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
