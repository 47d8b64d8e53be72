"""The warehouse layers: raw bronze, cleaned silver, the gold star schema and downstream marts."""
