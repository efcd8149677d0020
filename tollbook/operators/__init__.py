"""DataFrame operators shared across jobs. All of them are robust to key skew."""
