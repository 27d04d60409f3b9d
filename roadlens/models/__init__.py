"""Statistical models fitted to the crash tables."""
