"""Preparation of language-model training text: cleaning, deduplication, scoring and packing.

Each module holds one operator on DataFrames; ``reports`` holds the jobs that apply them to a
folder of tables.
"""
