"""Near-duplicate document detection using SimHash and the general pigeonhole principle."""

from ledgerlake.llm.simhash.dedup import (
    SimHashRule,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)

__all__ = [
    "SimHashRule",
    "drop_near_duplicates",
    "fingerprint",
    "near_duplicate_groups",
]
