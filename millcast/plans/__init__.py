"""End-to-end pipelines composed of jobs."""
