"""End-to-end jobs and reports, each runnable from a folder of input tables."""
