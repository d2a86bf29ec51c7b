"""Composite jobs: the catalogue job, loads into the history, and the current-state merge."""
