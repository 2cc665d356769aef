"""Reading the raw tables, loading typed tables, and the table catalog."""
