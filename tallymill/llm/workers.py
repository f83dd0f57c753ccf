"""Release unused Python worker memory between tasks.

Spark reuses workers, and their allocators retain the memory a task has freed. Arrow and NumPy cannot reuse each
other's free memory, so a worker grows to the sum of their peak usage across all the tasks it has run.
"""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

PartitionFunction = Callable[[Iterator], Iterator]


def _release_arrow_memory() -> None:
    # The system pool is the C library's heap, which NumPy also allocates from.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def releases_memory(task: PartitionFunction) -> PartitionFunction:
    """Decorate a partition function to release unused worker memory to the OS before and after it runs."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        _release_arrow_memory()
        yield from task(batches)
        _release_arrow_memory()

    return wrapper
