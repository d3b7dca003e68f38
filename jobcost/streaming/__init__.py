"""Incremental jobs on Structured Streaming: new log files in, jobs and estimates out."""
