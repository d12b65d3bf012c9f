"""Run history reports: outcomes, reliability, timing, cluster usage, flows and logs."""
