"""File-level jobs: land, search and rewrite files, and reroute lines between them."""
