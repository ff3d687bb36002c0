"""Native column expressions for times, numbers and forecast headers."""
