"""Analyses composed from the operators; each job takes (spark, data_dir)."""
