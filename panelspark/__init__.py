"""panelspark: a Spark-native builder of monthly state panels from raw energy and weather feeds.

The package turns landed API pages and raw feed tables into typed tables, daily and monthly
weather rollups, wide sector and fuel pivots, and a one-row-per-area-per-month serving panel,
then answers the panel questions (correlation, group comparison, trends) as DataFrames.

Layout:
  functions/  column expressions: strict parsing, decimal typing, statistics, JSON envelopes
  operators/  domain-free DataFrame operators: pivots, spine joins, top-k, revision finders
  sources/    feed readers, the versioned table store, page landing and request planning
  plans/      the energy jobs and analyses, one function per published query
  streaming/  Structured Streaming versions of the daily weather, landing and panel jobs
"""

__version__ = "0.1.0"
