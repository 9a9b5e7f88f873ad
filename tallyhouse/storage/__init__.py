"""Storage for results and intermediate data on any Hadoop-compatible file system."""
