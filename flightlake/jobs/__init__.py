"""Jobs that read sources and write tables. All are safe to rerun after a failure."""
