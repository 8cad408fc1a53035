"""Results for keys that come back often, such as the words of texts, held in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence


class RecentResults:
    """Computes a result once for each new key and forgets keys that were not asked for lately.

    Results lie in two tables that take turns: when the newer one holds ``limit`` characters of keys,
    it becomes the older one, and keys that are asked for again move on into the next.
    """

    def __init__(self, compute: Callable[[Sequence[str]], Iterable], limit: int):
        self._compute, self._limit = compute, limit
        self._new: dict = {}
        self._old: dict = {}
        self._size = 0

    def _take_turns(self) -> None:
        if self._size > self._limit:
            self._old, self._new, self._size = self._new, {}, 0

    def in_order(self, keys: Sequence[str]) -> list:
        """The result of each of ``keys``, which are all different. Faster than ``of``, but no result may be None."""
        self._take_turns()
        results = list(map(self._new.get, keys))
        missing = [i for i, result in enumerate(results) if result is None]
        for i in missing:
            results[i] = self._old.get(keys[i])
        unknown = [i for i in missing if results[i] is None]
        if unknown:
            for i, result in zip(unknown, self._compute([keys[i] for i in unknown])):
                results[i] = result
        self._new.update((keys[i], results[i]) for i in missing)
        self._size += sum(len(keys[i]) for i in missing)
        return results

    def of(self, keys: set[str]) -> dict:
        """A table that holds the results of at least ``keys``."""
        self._take_turns()
        missing = keys.difference(self._new)
        self._size += sum(map(len, missing))
        known = missing.intersection(self._old)
        self._new.update((key, self._old[key]) for key in known)
        unknown = list(missing.difference(known))
        if unknown:
            self._new.update(zip(unknown, self._compute(unknown)))
        return self._new
