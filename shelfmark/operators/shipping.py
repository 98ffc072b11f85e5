"""Broadcast models to executors. Each is size-checked, broadcast once, and deserialized once per worker process."""

import pickle
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import SparkContext, cloudpickle
from pyspark.sql import SparkSession

from shelfmark.settings import require

MAX_BROADCAST_BYTES = 3 << 29


class BroadcastHandle:
    """A handle that task closures can capture in place of a model, encoder, head or tokenizer."""

    def __init__(self, sc: SparkContext, value: object):
        # Use cloudpickle because broadcasts pickle classes by reference, and executors may not have this package.
        serialized = cloudpickle.dumps(value)
        require(
            len(serialized) <= MAX_BROADCAST_BYTES,
            f"a model of {len(serialized):,} bytes is too large to broadcast",
        )
        self.application = sc.applicationId
        self._broadcast = sc.broadcast({"packed": serialized})

    def get(self):
        """Return the worker's copy, which is reused across tasks along with its word caches and sessions."""
        payload = self._broadcast.value
        if "packed" in payload:
            payload["value"] = pickle.loads(payload.pop("packed"))
        return payload["value"]


_broadcast_cache: WeakKeyDictionary[object, BroadcastHandle] = WeakKeyDictionary()
_lock = Lock()


def broadcast_once(value: object) -> BroadcastHandle:
    """Broadcast ``value`` on first use and return its cached handle. ``value`` must not be mutated afterwards."""
    sc = SparkSession.active().sparkContext
    with _lock:
        if (
            value not in _broadcast_cache
            or _broadcast_cache[value].application != sc.applicationId
        ):
            _broadcast_cache[value] = BroadcastHandle(sc, value)
        return _broadcast_cache[value]
