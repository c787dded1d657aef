"""Point-in-time pregame features for pitchers and teams."""
