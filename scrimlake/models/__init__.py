"""Tables, views and exports published on top of the warehouse."""
