"""Data sources and sinks: feeds, exported files and warehouse tables."""
