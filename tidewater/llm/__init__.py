"""Operators for preparing training text at scale: tokens, near copies, filters, scores and mixes."""
