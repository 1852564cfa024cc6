"""Operators for preparing text corpora: de-duplication, filtering, mixing, scanning, archiving and encoding."""
