"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: de-duplication, decontamination, quality rules and
classification, license and secret scans, mixing, token counts and web archives.
"""
