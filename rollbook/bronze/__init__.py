"""Bronze layer: raw exports as string cells, with headers that vary between files."""
