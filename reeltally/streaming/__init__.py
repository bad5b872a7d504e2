"""Structured Streaming jobs that incrementally update stored tables and can be stopped and resumed at any point."""
