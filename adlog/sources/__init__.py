"""Raw data sources: landing folders, zip archives and text files."""
