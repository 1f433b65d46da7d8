"""Input tables and readers for HTML listings, ZIP archives and delimited files."""
