"""Map legacy shipper, buyer and item codes to new ones, and validate the mapping tables."""
