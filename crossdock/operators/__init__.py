"""Job-independent DataFrame operators designed to handle data skew."""
