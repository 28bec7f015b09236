"""Jobs that read batches and write the stored tables."""
