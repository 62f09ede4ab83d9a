"""Read-only reports and models over the raw inputs and the stored tables."""
