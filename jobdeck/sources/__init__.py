"""Data sources and sinks: tables, exports, databases and the cluster's history service."""
