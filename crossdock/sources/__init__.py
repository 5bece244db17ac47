"""Readers for text files, workbooks, Parquet folders, databases, catalogs and manifests."""
