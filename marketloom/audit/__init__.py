"""Profiling and data-quality checks for the raw tables. Issues are reported, never fixed."""
