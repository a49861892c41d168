"""DataFrame -> DataFrame building blocks over the feed and the archive."""
