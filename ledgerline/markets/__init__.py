"""Price history for polled coin prices, stock quotes and trading-card sales."""
