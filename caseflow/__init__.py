"""caseflow: outbreak case reporting and relief-supply tracking on Apache Spark.

The package turns fetched landing pages, province history documents and two
captured message feeds (region records and supply movements) into the tables a
reporting dashboard reads: national totals and trends, province and city
snapshots, imported-case rankings and a signed supply ledger.

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, so the same logic runs as a batch job over a captured feed and
inside Structured Streaming micro-batches.

Layout:

* ``sources``   - reading feeds, fetched documents and stored tables.
* ``functions`` - column expressions shared by operators (lenient JSON numbers,
  local dates, HTML payload extraction, ledger signs).
* ``operators`` - the relational work: decoding, latest-record selection,
  aggregation, ranking, ingest, reports and analytics.
* ``plans``     - complete jobs that read the input tables from a folder and
  return the result DataFrame.
* ``streaming`` - keyed, versioned table upserts and the streaming jobs.
"""

__all__ = ["schemas"]
