"""Source schemas, readers and the raw landing zone."""
