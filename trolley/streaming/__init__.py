"""Incremental jobs: running counts over streams and keyed tables merged by batch."""
