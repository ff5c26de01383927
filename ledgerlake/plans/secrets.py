"""Prevent demo secrets from being used for persisted output."""

from __future__ import annotations

from typing import TypeVar

Secret = TypeVar("Secret")


def resolve_secret(
    secret: Secret | None, demo_secret: Secret, output_dir: str | None
) -> Secret:
    """Return the caller's secret, falling back to the demo secret only when ``output_dir`` is not set.

    The demo secret is public, so it is only safe for trial runs whose output is discarded.
    """
    if secret is not None:
        return secret
    if output_dir is not None:
        raise ValueError("a run with an output folder needs a secret of its own")
    return demo_secret
