"""Run-level retries for failures that Spark's task retries do not recover from."""

import logging
import traceback
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from casewatch.errors import BusinessError, TooManyFailuresError

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    tries: int = 3
    fail_when_exhausted: bool = False

    def run(self, func: Callable[[], Result]) -> Result | None:
        """Return the result of the first successful attempt. A `BusinessError` is re-raised without retrying.

        If all attempts fail, return None, or raise `TooManyFailuresError` if `fail_when_exhausted` is set.
        """
        last_error = None
        for attempt in range(1, self.tries + 1):
            try:
                return func()
            except BusinessError as error:
                log.error("try %d stopped on a business error: %s", attempt, error)
                raise
            except Exception as error:
                log.error(
                    "try %d of %d failed: %s",
                    attempt,
                    self.tries,
                    describe_error(error),
                )
                last_error = error
        if self.fail_when_exhausted:
            raise TooManyFailuresError(f"all {self.tries} tries failed") from last_error
        return None


def describe_error(error: Exception) -> str:
    """Format an error's type and traceback. The message is omitted because Spark includes data values in it."""
    error_type = type(error).__name__
    if isinstance(error, PySparkException) and error.getCondition():
        error_type += f" [{error.getCondition()}]"
    elif isinstance(error, Py4JJavaError):
        error_type += f" [{error.java_exception.getClass().getName()}]"
    return f"{error_type}\n{''.join(traceback.format_tb(error.__traceback__)).rstrip()}"
