"""Dictionary-driven replication of operational tables, and enrichment of the replicas, on Spark.

The package copies the tables of a student information system into an analytics store.
A data dictionary decides which columns each replica keeps and what they are called, a
control table decides which tables an hourly or daily run loads, and a set of join-driven
updates enriches a wide student snapshot from person, school, membership and enrolment
tables. Every step is a DataFrame transformation; only table names and column metadata
ever reach the Spark driver.

Layout:

- ``sources``: declared source schemas and validated reads, the versioned replica store,
  JDBC extraction.
- ``functions``: column expressions (text comparison keys, label cleaning, list splitting).
- ``operators``: DataFrame -> DataFrame building blocks (dictionary, conform, enrich, lists,
  control table, data-quality and summary reports).
- ``plans``: whole jobs composed from operators (replication runs, the student snapshot).
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
