"""Words of whole texts, and what a worker remembers about them between batches and tasks."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

#: str.split() parts words at these four, though they aren't white space.
_CONTROLS = "\x1c\x1d\x1e\x1f"
#: Characters of a word that is worth remembering.
LONGEST = 80
_between_spaces = re.compile(r"[^ \t\n\r\f\v]+").findall


def white_words(text: str) -> list[str]:
    """Parts of a text between white space."""
    return _between_spaces(text) if any(c in text for c in _CONTROLS) else text.split()


class WordMemory(dict):
    """A dictionary that works out the value of a word when it is first asked for.

    At most 2 * most values are held. When the dictionary is full it becomes the
    older half, whose words are forgotten unless they come up again. Very long
    words are never held.
    """

    def __init__(self, work: Callable[[str], Any], most: int):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, word: str) -> Any:
        value = self.older[word] if word in self.older else self.work(word)
        if len(word) > LONGEST:
            return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What make returns, kept for later tasks of this worker process that ask for the same key.

    A worker keeps one thing only, so another key makes it forget the last.
    """
    shelf = sys.modules.setdefault("tidemark_kept_in_worker", ModuleType("tidemark_kept_in_worker"))
    if getattr(shelf, "key", None) != key:
        shelf.key, shelf.value = None, None
        shelf.value = make()
        shelf.key = key
    return shelf.value
