"""Token ids of whole texts, by a tokenizer with word ends that drops white space.

Such a tokenizer never joins characters across white space, so a text's ids are
the ids of its words in a row. Words repeat, and a Python process keeps the ids
of those that it has met. Of new words, those made of small letters and the
signs after them go straight to the tokenizer's model, which skips the
clean-up that they don't need. All others are encoded in full, many by one call.
"""

from __future__ import annotations

import re
from array import array

import numpy as np

# Letters and the punctuation after them, which the tokenizer takes apart: a-z, the small letters of Latin-1, ASCII signs.
_PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])*)([!-/:-@\[-`{-~]*)")
# The model's characters for the bytes that the byte-level alphabet doesn't print as themselves.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_CHARACTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}
_TABLES: dict[str, "WordIds"] = {}


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers in bytes; emptied between batches once it holds ``most`` words."""

    def __init__(self, path: str, most: int = 1_000_000, at_once: int = 50_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.most, self.at_once = most, at_once
        self.find_tokens = self.tokenizer.model.tokenize
        self.size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain_added = [token for token in self.added if _PLAIN.fullmatch(token)]

    def split(self, text: str | None) -> list[bytes]:
        """The words of a text in lower case, but as written where the text may hold an added token, whose case matters."""
        raw = (text or "").encode("utf-8", "replace")
        lower = raw.lower()
        return (raw if any(token in lower for token in self.added) else lower).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null is an empty text."""
        words = [self.split(text) for text in texts]
        if len(self) > self.most:
            self.clear()
        self._learn(set().union(*words).difference(self))
        return [b"".join(map(self.__getitem__, w)) for w in words]

    def _learn(self, new: set[bytes]) -> None:
        other = []
        for word in new:
            match = _PLAIN.fullmatch(word)
            if match and not any(token in word for token in self.plain_added):
                letters, signs = match.groups()
                if not (letters and signs):
                    self._learn_part(word)
                else:
                    self[word] = (self.get(letters) or self._learn_part(letters)) + (self.get(signs) or self._learn_part(signs))
            else:
                other.append(word)
        for i in range(0, len(other), self.at_once):
            self._learn_in_full(other[i : i + self.at_once])

    def _learn_part(self, part: bytes) -> bytes:
        """Learn letters alone or signs alone."""
        written = part.decode("latin-1")
        if not part.isascii():
            written = written.translate(_CHARACTERS)
        ids = self[part] = array("I", [token.id for token in self.find_tokens(written)]).tobytes()
        return ids

    def _learn_in_full(self, words: list[bytes]) -> None:
        """Learn words of any kind; a token belongs to the word in which it starts."""
        written = [word.decode("utf-8") for word in words]
        found = self.tokenizer.encode(" ".join(written), add_special_tokens=False)
        starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
        ends = np.cumsum([len(word) + 1 for word in written])
        ids, a = np.array(found.ids, "<u4").tobytes(), 0
        for word, b in zip(words, (4 * np.searchsorted(starts, ends)).tolist()):
            self[word] = ids[a:b]
            a = b


def word_ids(path: str) -> WordIds:
    """The word table of this Python process, kept from task to task."""
    if path not in _TABLES:
        _TABLES[path] = WordIds(path)
    return _TABLES[path]
