"""feedlens: Spark-native analytics over a wiki family's change feed.

The library turns a stream of JSON change events into three layers of
tables -- master tables of changes, edits and logs partitioned by event
hour, hourly partial views, and final all-time views -- and serves exact
rankings of editors, languages and pages, edit statistics and live
activity counters.  Every transform is a ``DataFrame -> DataFrame``
function shared by batch and Structured Streaming jobs; only the modules
under ``plans`` and ``streaming`` write anything.

Packages:

``functions``  column expressions: JSON field extraction, event identity,
               event hours, hour ranges, legacy literal decoding.
``sources``    readers and writers for feed records, text lines, the
               legacy archive, stored tables and two-column report files.
``operators``  projections, filters, hourly and final views, rankings,
               reports, legacy reports and fact tables.
``plans``      multi-step jobs: master import and merge, hourly refresh,
               resume, final rebuild, late-data repair, legacy batch.
``streaming``  streaming sources and the live jobs.
"""

from feedlens.session import configure_for_scale, ensure_utc

__all__ = ["configure_for_scale", "ensure_utc"]
