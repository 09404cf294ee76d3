"""Spark jobs for event ticketing and sponsorship data.

The package turns the eight state tables of a ticketing store (venues, showings,
accounts, address books, bookings, tickets, sponsors and contracts) and its
request logs into reports, data-quality audits and batch or streaming
applications of requests. Everything is expressed with the DataFrame API so that
Catalyst plans it and the work is partitioned across a cluster.

Sub-packages:

* ``sources``   - fixed schemas, typed loading of state tables and request logs.
* ``functions`` - column expressions shared by the jobs (ticket codes, ages, ...).
* ``operators`` - DataFrame-in, DataFrame-out operators: reports, rules, checks
  and the batch application of requests.
* ``plans``     - named jobs that bind operators to a folder of Parquet tables and
  write their results.
* ``streaming`` - Structured Streaming versions of the gate and request jobs.
"""

DEFAULT_AS_OF_TEXT = "2026-06-01"
