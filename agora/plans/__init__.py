"""Jobs: each function takes (spark, root) — the folder holding the source
tables — and returns the DataFrame of one published result, composing the
operators lazily so Catalyst sees one plan per job."""
