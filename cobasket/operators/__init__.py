"""DataFrame operators for market-basket analysis."""
