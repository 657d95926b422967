"""Film-specific DataFrame transformations shared across jobs."""
