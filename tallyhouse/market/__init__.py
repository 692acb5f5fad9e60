"""Quotes, spreads and depth from order-book responses."""
