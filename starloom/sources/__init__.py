"""Source tables, topics and warehouse tables."""
