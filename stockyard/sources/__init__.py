"""Table readers and writers for exports, catalog databases and output folders."""
