"""Export tables as partitioned text files, or copy them to another folder or database."""
