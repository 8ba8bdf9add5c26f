"""For-hire trip jobs: pickup zones, distances, waiting times and ingestion of monthly trip file deliveries."""
