"""Subscriber profiles for marketing, merged from three feeds."""
