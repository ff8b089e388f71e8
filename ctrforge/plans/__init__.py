"""Jobs and (spark, source folder) entry points built from the operators; only these write."""
