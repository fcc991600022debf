"""Writers for tables, topics and the search index; all safe to replay."""
