"""DataFrame-to-DataFrame operators: readings, windows, rollups, merges, inventory, views,
search and data-quality reports."""
