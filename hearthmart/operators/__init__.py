"""Domain-independent DataFrame operators.

Every operator assumes that keys may be heavily skewed, and either reduces rows before the shuffle or splits hot keys
across partitions.
"""
