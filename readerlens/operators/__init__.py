"""DataFrame-to-DataFrame operators: flattening, models, reports and breakdowns."""
