"""Tables updated incrementally by Structured Streaming as callbacks, reports and log lines arrive."""
