"""Jobs that compose the operators over a folder of tables, and incremental jobs."""
