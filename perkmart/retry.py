"""Retry helpers for idempotent steps."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)
Result = TypeVar("Result")


class NonRetryableError(Exception):
    """A permanent failure that should not be retried."""


def with_retry(
    name: str, step: Callable[[], Result], delay_seconds: float = 0
) -> Result:
    """Run ``step``, retrying once on failure. Spark itself retries only tasks and stages."""
    try:
        return step()
    except NonRetryableError:
        raise
    except Exception as error:
        log.warning(
            "%s stopped and will be retried: %s", name, short_error_message(error)
        )
        time.sleep(delay_seconds)
        return step()


def short_error_message(error: Exception) -> str:
    """Return the first line of the error message, omitting any JVM stack trace."""
    return str(error).strip().partition("\n")[0] or type(error).__name__
