"""DataFrame operators: projections, enrichment, latest-per-key, dedupe, audits, transfers."""
