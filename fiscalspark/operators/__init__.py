"""DataFrame-to-DataFrame operators: staging, upserts, reports, quality rules
and diagnostics."""
