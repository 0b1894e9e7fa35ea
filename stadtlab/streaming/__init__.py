"""Structured Streaming jobs: landed files are read as streams, every micro-batch is merged into
partitioned state tables with latest-wins rules, and progress lives in the checkpoint."""
