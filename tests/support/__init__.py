"""Test helpers: synthetic inputs and simple, unoptimized reference implementations."""
