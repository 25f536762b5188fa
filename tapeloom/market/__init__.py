"""Market data: tick messages, the bronze, silver and gold layers, daily bars, marts and the watchlist."""
