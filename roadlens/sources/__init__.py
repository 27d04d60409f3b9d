"""Read and write files and tables on any file system accessible to Spark."""
