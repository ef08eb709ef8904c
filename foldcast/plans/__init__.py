"""Jobs and named queries for each domain, built from the generic operators."""
