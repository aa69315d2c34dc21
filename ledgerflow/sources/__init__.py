"""Reading order tables and raw CSV lines."""
