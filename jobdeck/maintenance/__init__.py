"""Jobs that incrementally maintain the history tables and can recover from an interruption at any point."""
