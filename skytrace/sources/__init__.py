"""Table readers and the dated snapshot store."""
