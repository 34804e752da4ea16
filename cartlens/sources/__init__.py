"""Readers and writers of the input, feature, model and serving tables."""
