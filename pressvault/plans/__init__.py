"""Load jobs over the feed and the archive, and ready-to-run jobs over tables."""
