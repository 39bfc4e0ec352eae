"""Preparation of training text: language, near duplicates, secrets, licences, quality, mixing, tokens."""
