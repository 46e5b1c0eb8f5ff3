"""Statistical models fitted to typed collisions."""
