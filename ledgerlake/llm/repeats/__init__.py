"""Maximal repeat detection and exact substring deduplication using an enhanced suffix array."""

from ledgerlake.llm.repeats.dedup import RepeatIndex, index_repeats, remove_repeats
from ledgerlake.llm.repeats.suffixes import RepeatRule

__all__ = ["RepeatIndex", "RepeatRule", "index_repeats", "remove_repeats"]
