"""Runnable jobs. Each takes a SparkSession and the folder holding the tables.

Tables are read as ``<root>/<name>.parquet``. Jobs that write put their output
in a fresh folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.

* ``detection``: parsing, time buckets, the three detection rules, bursts,
  rule comparison and threshold sweep, sessions, detect-and-block.
* ``filtering``: the stored blocklist, filtering views and reviews, audit,
  per-address impact, stale entries, hourly share of blocked traffic.
* ``reports``: most viewed items and categories, device mix, ratings,
  enrichment and catalog gaps.
* ``reviews``: completeness, spam labels and rule evaluation, quarantine,
  retry removal, reviews from addresses that never viewed the item.
* ``catalog``: item table rules, renumbering, CSV and JSON round trips, the
  separator-less export, sampling.
* ``logs``: raw TSV lines, TSV writing, hourly layouts, arrival windows and
  the registered view over landed files.
* ``streams``: the streaming jobs, run until the available input is done.
* ``estimates``: heavy hitters, reach, rate quantiles and the spam classifier.
* ``daily``: the end-to-end run and the read-only flagship.
* ``backfill``: the daily job replayed over days that have landed.
* ``demand``: next items, surges, view samples and the view cube.
* ``summaries``: one table per item, copied review texts, delivery quality.
* ``sharing``: copies of the logs without addresses.

``reference_sql`` holds shared pieces of the DuckDB SQL each job is tested
against; each job module keeps its own SQL next to its code.
"""
