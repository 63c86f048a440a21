"""DataFrame operators: cleaning, profiling, quality, enrichment, measures, reports, KPIs, audits."""
