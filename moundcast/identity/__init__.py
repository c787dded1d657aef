"""Entity resolution across schedule names, the player register, player pages and stored game logs."""
