"""Reusable DataFrame transformations. None of them reads or writes a dataset."""
