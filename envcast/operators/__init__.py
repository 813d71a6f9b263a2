"""DataFrame operators: merge, scoring, cleaning, quality checks, star schema
and forecast analytics."""
