"""Loaders that turn exports into typed rows, rejects, identities and a run log."""
