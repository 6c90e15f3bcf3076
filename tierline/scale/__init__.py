"""Skew-resistant building blocks for data in which one key holds a large share of the rows.

They contain no retail-specific logic. The operators use them wherever a plain join or window
would send all rows of a hot key to a single task.
"""
