"""Build and correct the new system's master data: partners, places, carriers and varieties."""
