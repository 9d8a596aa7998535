"""Spark jobs that load a training programme's form and spreadsheet exports into a data warehouse."""
