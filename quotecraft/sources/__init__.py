"""Table sources and sinks: landed responses, raw tables, marts and exports."""
