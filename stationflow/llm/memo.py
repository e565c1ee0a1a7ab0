"""What a Python worker has worked out about pieces of text, within bounded memory."""

from __future__ import annotations

from collections.abc import Iterable

#: Texts split into pieces at a time; pieces take several times the room of their text.
TEXTS_AT_ONCE = 500


class Memo:
    """Values by piece of text, in two generations.

    When the young generation is full it becomes the old one, and the old one is
    dropped. Pieces that are met again move to the young one, so common words
    stay and rare ones go.
    """

    def __init__(self, most: int = 200_000) -> None:
        self.most, self.young, self.old = most, {}, {}

    def unknown(self, pieces: Iterable[Iterable[str]]) -> list[str]:
        """The pieces without a value; the others can be read from ``young`` now.

        Texts are taken one at a time, so a generator keeps only distinct pieces in memory.
        """
        if len(self.young) > self.most:
            self.young, self.old = {}, self.young
        found, new = set(), []
        for of_text in pieces:
            found.update(of_text)
        for piece in found.difference(self.young):
            if piece in self.old:
                self.young[piece] = self.old[piece]
            else:
                new.append(piece)
        return new
