"""Readers and writers: gauge tables, raw station CSVs, basins and the run manifest."""
