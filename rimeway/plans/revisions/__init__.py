"""Jobs that ingest corrected, late-arriving and withdrawn records."""
