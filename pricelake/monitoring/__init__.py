"""Reports on the health of the provider, the feed and the stored series."""
