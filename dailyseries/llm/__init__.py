"""Preparation of text for training language models: encoding, packing, filtering and de-duplication."""
