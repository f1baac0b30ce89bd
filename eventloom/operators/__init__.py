"""DataFrame-to-DataFrame operators over the event log and the report tables."""
