"""Input tables with explicit schemas, and the stored history table."""
