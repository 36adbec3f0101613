"""DataFrame transformations for reports and market analytics over ticks, logs and stored bars."""
