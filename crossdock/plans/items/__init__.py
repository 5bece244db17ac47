"""Load and maintain the item master, the item cross-reference and the freight reports."""
