"""Strings of edits that share their beginnings, compared without reading them through."""

from __future__ import annotations

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class EditStrings:
    """A growing family of strings, each made by adding one character to an earlier one.

    A string is a number. It is linked to its beginnings of 1, 2, 4, ... characters
    less and has a rolling hash, so where two strings part is found in as many
    steps as their length has bits. Nothing is copied or changed: adding to a
    string leaves it as it was. String 0 is empty.
    """

    def __init__(self) -> None:
        self.last, self.length, self.hashes = [""], [0], [0]
        self.shorter: list[list[int]] = [[]]

    def longer(self, string: int, character: str) -> int:
        """The string with ``character`` added."""
        links = [string]
        while len(further := self.shorter[links[-1]]) >= len(links):
            links.append(further[len(links) - 1])
        self.shorter.append(links)
        self.last.append(character)
        self.length.append(self.length[string] + 1)
        self.hashes.append((self.hashes[string] * _BASE + ord(character)) % _PRIME)
        return len(self.last) - 1

    def text(self, string: int) -> str:
        """The characters of a string."""
        out = []
        while string:
            out.append(self.last[string])
            string = self.shorter[string][0]
        return "".join(reversed(out))

    def _beginning(self, string: int, length: int) -> int:
        while (more := self.length[string] - length) > 0:
            string = self.shorter[string][more.bit_length() - 1]
        return string

    def _equal(self, a: int, b: int) -> bool:
        """Whether two strings of equal length and hash are equal, read back to where they are the same one."""
        while a != b:
            if self.last[a] != self.last[b]:
                return False
            a, b = self.shorter[a][0], self.shorter[b][0]
        return True

    def before(self, a: int, b: int) -> bool:
        """Whether string ``a`` sorts before string ``b``."""
        common = min(self.length[a], self.length[b])
        x, y = self._beginning(a, common), self._beginning(b, common)
        if self.hashes[x] == self.hashes[y]:
            return self.length[a] < self.length[b] if self._equal(x, y) else self.text(a) < self.text(b)
        for step in reversed(range(len(self.shorter[x]))):
            if step < len(self.shorter[x]):
                p, q = self.shorter[x][step], self.shorter[y][step]
                if self.hashes[p] != self.hashes[q]:
                    x, y = p, q
        if not self._equal(self.shorter[x][0], self.shorter[y][0]):  # two different beginnings have one hash
            return self.text(a) < self.text(b)
        return self.last[x] < self.last[y]
