"""DataFrame operators: extraction, reshaping, variant joins, cleaning, history, reports, analytics."""
