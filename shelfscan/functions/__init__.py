"""Column functions and the per-page element selector."""
