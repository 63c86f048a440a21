"""rxledger: commercial sales analytics for a pharmaceutical company, on Spark.

The package turns raw monthly sales extracts, master sheets, plan sheets and
syndicated market data into a clean dimensional warehouse and the measures
that sit on top of it (budget versus actual, gross margin, market share,
year-to-date, rolling forecasts).

Layout:

- ``functions``: column expressions (parsing, code normalisation, ratios).
- ``sources``: reading the source sheets, CSV extracts, the warehouse store
  and CSV exports.
- ``operators``: DataFrame-to-DataFrame operators (cleaning, profiling,
  data quality, enrichment, measures, reports, KPIs, audits).
- ``plans``: multi-step jobs that write tables (warehouse set-up, historical
  and monthly loads, raw import, forecast snapshots, plan import, month-end).
- ``streaming``: Structured Streaming versions of the monthly load.
"""

__version__ = "0.1.0"
