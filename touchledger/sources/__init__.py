"""Read raw tables and uploads, and write results, on any file system that Spark supports."""
