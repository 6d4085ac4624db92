"""The sales star schema built from flat orders, and its reports."""
