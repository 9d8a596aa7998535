"""Read-only reports for dashboards and pipeline operators."""
