"""Models trained on the catalog: duplicate matching and food tag suggestions."""
