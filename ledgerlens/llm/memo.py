"""Results for repeated words, kept between batches in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class Memo:
    """Values of ``compute`` by word. Two generations of ``room`` words each: when the young one is
    full the old one is forgotten, so words that keep coming are never computed again."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable[bytes]], room: int = 400_000, at_once: int = 20_000):
        self.compute, self.room, self.at_once = compute, room, at_once
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def joined(self, texts: list[list[bytes]]) -> list[bytes]:
        """For each list of words, the words' values joined."""
        missing = set().union(*texts).difference(self.young)
        if len(self.young) + len(missing) > self.room:
            self.old, self.young = self.young, {}
            missing = set().union(*texts)
        again = missing & self.old.keys()
        self.young.update((word, self.old[word]) for word in again)
        new = list(missing - again)
        for at in range(0, len(new), self.at_once):
            part = new[at : at + self.at_once]
            self.young.update(zip(part, self.compute(part)))
        find = self.young.__getitem__
        return [b"".join(map(find, text)) for text in texts]
