"""Input readers that enforce schemas, and output storage that leaves existing data intact if a write fails."""
