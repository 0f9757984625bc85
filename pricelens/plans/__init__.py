"""Jobs: operator compositions over a folder of stored tables."""
