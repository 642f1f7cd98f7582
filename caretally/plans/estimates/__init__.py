"""Sketches, samples and fitted estimates. Sampling is deterministic for a given input."""
