"""Line-level deduplication by exact match or edit distance."""
