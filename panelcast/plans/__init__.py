"""Composite stages: cleaning, feature building and the month-by-month forecast loop."""
