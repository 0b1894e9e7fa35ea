"""Readers and writers: source tables, files, JDBC and download manifests."""
