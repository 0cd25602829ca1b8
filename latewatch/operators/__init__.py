"""DataFrame-to-DataFrame operators: layers, flattening, checks, percentiles."""
