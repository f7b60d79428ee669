"""Writers for payloads, refined tables and the state of incremental jobs."""
