"""Writers for published JSON and incrementally updated tables."""
