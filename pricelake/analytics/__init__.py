"""Per-asset and market-wide metrics."""
