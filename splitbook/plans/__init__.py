"""Plans: the layered pipeline, the report jobs, table definitions and the refresh entry points."""
