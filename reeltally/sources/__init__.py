"""Data sources and sinks. Paths may be any Hadoop-supported URI."""
