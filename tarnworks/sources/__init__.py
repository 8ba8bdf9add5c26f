"""Reading tables and files, and publishing results."""
