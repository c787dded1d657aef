"""Durable storage that lets job results survive executor loss and interrupted runs."""
