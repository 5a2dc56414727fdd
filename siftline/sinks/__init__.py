"""Writers for exports and reports."""
