"""Batch jobs. Each takes its inputs and an output folder, and writes named outputs under that folder."""
