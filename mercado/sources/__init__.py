"""Reading landing tables and files, and the versioned table catalog jobs write to."""
