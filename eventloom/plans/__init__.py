"""Jobs: end-to-end runs from the stored tables to report tables."""
