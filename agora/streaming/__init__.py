"""Structured Streaming jobs: the order fact, monthly sales and question routing kept current."""
