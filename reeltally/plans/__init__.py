"""Batch jobs that read files and write reports or stored tables. Each takes its paths as arguments."""
