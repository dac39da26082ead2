"""Retry helper for idempotent operations."""

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def with_retries(
    operation: Callable[[], Result], retries: int, delay: timedelta = timedelta()
) -> Result:
    """Call ``operation``, retrying up to ``retries`` times. Raise the last error if all fail."""
    for _ in range(retries):
        try:
            return operation()
        except Exception:
            log.warning("step failed; trying again in %s", delay, exc_info=True)
            time.sleep(delay.total_seconds())
    return operation()
