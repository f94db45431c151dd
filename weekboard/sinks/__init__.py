"""Writers for output tables and published site files."""
