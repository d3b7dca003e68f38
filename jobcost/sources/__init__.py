"""Readers and writers: raw logs, price data, catalogs, job and estimate tables."""
