"""Jobs that load landed API responses into warehouse tables and report on the feed."""
