"""Statistical models trained on station readings."""
