"""Statistical models of user behaviour."""
