"""Table definitions, warehouse storage, and readers for uploaded files."""
