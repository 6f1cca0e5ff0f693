"""recordflow: Spark jobs that turn recurring record exports into clean, current tables.

Subpackages:

* ``functions``  column expressions (missing-value spellings, export stamps,
  award-name cleaning, keyword classification, URL ids)
* ``sources``    table and CSV readers, header-resolving scans, sinks and a
  versioned table store
* ``operators``  DataFrame operators: deduplication, ordinals, replayed
  merges, key checks, HTML extraction, connected components
* ``plans``      the ready-made jobs for aid awards, applications, the college
  directory and stored pages, plus their reports
* ``streaming``  incremental loads with Structured Streaming
"""

__version__ = "0.1.0"
