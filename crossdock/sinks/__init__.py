"""Writers for text files, result tables and the target tables of loads."""
