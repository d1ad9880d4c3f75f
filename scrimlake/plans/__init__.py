"""Base logical plans shared across jobs."""
