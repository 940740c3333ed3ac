"""A bounded cache for memoizing per-word tokenizer results."""

from collections.abc import Callable

MAX_ENTRIES = 500_000
MAX_KEY_LENGTH = 64


class MemoCache(dict):
    """Memoize ``compute(word)`` as ``cache[word]``. A cache hit costs one dictionary lookup.

    Long words are not cached. The cache is cleared when full; frequent words quickly repopulate it.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str | bytes):
        result = self.compute(word)
        if len(word) <= MAX_KEY_LENGTH:
            if len(self) >= MAX_ENTRIES:
                self.clear()
            self[word] = result
        return result
