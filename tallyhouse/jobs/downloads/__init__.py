"""Jobs that process the export download log."""
