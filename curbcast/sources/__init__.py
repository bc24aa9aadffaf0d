"""Input table readers, and storage for tables and models on any Hadoop-compatible file system."""
