"""Serialization helpers for distributing the library's Python code to executors."""

import pickle
import sys
from collections.abc import Callable

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's or package's functions by value so they are serialized with the tasks that call them.

    Executors then need NumPy, pandas and PyArrow installed, but not this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class PrepickledFunction:
    """Wrapper that pickles a function once for reuse across many jobs. Unpickles as the original function."""

    def __init__(self, function: Callable) -> None:
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (self._pickled,)
