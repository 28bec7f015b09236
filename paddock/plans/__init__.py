"""Silver and gold tables as pure DataFrame plans."""
