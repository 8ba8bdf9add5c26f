"""Entity matching: find the listings in two retailers' catalogs that refer to the same product."""
