"""What Python workers keep between tasks."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache


@lru_cache(maxsize=1)
def kept_model(build: Callable, *args):
    """``build(*args)``, kept until this worker process needs another model.

    Spark uses worker processes again for later jobs. With one model at a time, the
    caches of jobs that follow each other don't add up.
    """
    return build(*args)
