"""DataFrame → DataFrame operators: cleaning, facts, metrics, reports, checks."""
