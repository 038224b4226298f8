"""Readers for medal tables and delivered text files."""

from podium.sources.tables import read_table
from podium.sources.text import scan_lines

__all__ = ["read_table", "scan_lines"]
