"""Read-only reports on builds, champions and players."""
