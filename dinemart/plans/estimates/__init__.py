"""Approximate metrics computed with sketches, which aggregate each group in a fixed amount of memory."""
