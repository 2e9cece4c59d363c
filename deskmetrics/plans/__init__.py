"""Multi-step plans: the daily refresh, incremental loads and the dashboard refresh."""
