"""Models trained on run history: failure risk, run duration, failure causes, cluster load and log anomalies."""
