"""Preparing training text at corpus scale: cleaning, deduplication, scanning, mixing, formatting."""
