"""Batch and streaming analytics for flight-traffic snapshots, written on Spark DataFrames.

The package ingests a live-position feed and the detail payloads fetched for each flight,
reconciles their loosely typed fields, enriches every flight with its manufacturer, continents,
scheduled duration and country of registration, audits the lookups, and publishes reports as dated
Parquet and CSV snapshots. Every step is a DataFrame transformation so that Catalyst plans it and the
same code runs on a laptop or a large cluster.

Layout:

- ``sources``: declared schemas, table readers and the dated snapshot store.
- ``functions``: column expressions (JSON kinds, geodesy, text rules) and lookup tables.
- ``operators``: DataFrame-to-DataFrame steps (feed hygiene, detail attachment, enrichment, reports,
  audits, route-graph algorithms).
- ``plans``: end-to-end jobs over a data folder (extract, enrich, publish, replay, backfill, merges).
- ``streaming``: Structured Streaming jobs over the same tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
