"""Feed descriptions, landing readers and raw tables."""
