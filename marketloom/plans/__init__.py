"""End-to-end pipelines from raw tables to stored outputs, used as scheduler entry points."""
