"""Gold layer: a pseudonymized star schema of dimensions, facts and versioned scores."""
