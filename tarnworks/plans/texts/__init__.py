"""Model inference jobs for any text table: classification, structured extraction and search indexing."""
