"""Jobs over a folder of raw tables, stored-table handling and the full batch."""
