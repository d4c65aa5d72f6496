"""Signal backtests, strategy variants and parameter tuning."""
