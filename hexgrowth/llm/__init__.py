"""Preparing training text at scale: cleaning, de-duplicating, scoring, sharding and packing documents.

Each module holds one operator over a DataFrame of documents; ``queries`` applies them to a tables folder.
"""
