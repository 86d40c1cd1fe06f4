"""Retry logic for job steps. Spark retries failed tasks automatically, but not a failed write or commit."""

from __future__ import annotations

import logging
from collections.abc import Callable

log = logging.getLogger(__name__)


def run_with_retries(
    name: str, action: Callable[[], object], tries: int = 5
) -> Exception | None:
    """Run an idempotent action up to ``tries`` times. Return ``None`` on success, otherwise the last exception."""
    last_error = None
    for attempt in range(1, tries + 1):
        try:
            action()
            return None
        except Exception as error:
            log.warning(
                "Attempt %d of %d at %s failed: %s", attempt, tries, name, error
            )
            last_error = error
    return last_error
