"""Jobs that audit and repair previously loaded warehouse data."""
