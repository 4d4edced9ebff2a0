"""Memory of the Python workers, which stay next to their executor after a task."""

from __future__ import annotations

import pyarrow as pa


def release_memory() -> None:
    """Give back to the system what Arrow keeps of freed batches, often more than all that a worker still uses."""
    pa.default_memory_pool().release_unused()
