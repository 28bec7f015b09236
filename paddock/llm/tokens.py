"""Token ids of many texts with a public tokenizer, each distinct word encoded once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from paddock.llm.shared import ranges

#: Words whose ids a Python worker remembers from one batch to the next.
REMEMBERED = 500_000
#: Stands between words that are encoded in one go.
_GAP = b"\x00"
#: Punctuation at the end of a word, after an ASCII letter, a digit or an accented Latin letter.
_TAIL = re.compile(rb"([!-/:-@\[-`{-~](?:(?<=[a-z0-9].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))[!-/:-@\[-`{-~]*)(?=\s|$)")


class Codes(dict):
    """Numbers for words, in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


class Encoder:
    """Encodes UTF-8 texts exactly as the tokenizer would, without special tokens.

    A tokenizer that drops white space and lower-cases encodes every word by
    itself. Then only words not met before reach it, many in one call; the
    punctuation after a word is a word of its own. Texts that may hold a
    special token, and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        gap = ids(_GAP.decode())
        self.gap = gap[0] if len(gap) == 1 else None
        self.wordwise = self.gap is not None and ids("Ab, c\n\n d.") == [
            i for w in ("ab", ",", "c", "d", ".") for i in ids(w)]
        # Ids of pieces that end a word.
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.code = Codes()
        self.ids, self.starts, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _whole(self, text: bytes) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")],
                                                 add_special_tokens=False)
        return np.array(found[0].ids, np.uint32)

    def _joined(self, words: list[bytes], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, encoded as one text, and how many each has.

        Words of letters only have one last piece each; between others stands
        a gap.
        """
        if plain:
            ids = self._whole(b" ".join(words))
            ends = np.flatnonzero(self.last[ids])
            if len(ends) == len(words):
                return ids, np.diff(np.r_[-1, ends])
        ids = self._whole((b" " + _GAP + b" ").join(words) + b" " + _GAP)
        return ids[ids != self.gap], np.diff(np.r_[-1, np.flatnonzero(ids == self.gap)]) - 1

    def _learn(self) -> None:
        """Ids of the words that were asked for since the last time."""
        new, self.code.new = self.code.new, []
        plain = np.array([w.isalpha() or w.decode("utf-8", "replace").lower().isalpha() for w in new], bool)
        ids, lengths = [], np.zeros(len(new), np.int64)
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        for letters, own in ((True, order[:plain.sum()]), (False, order[plain.sum():])):
            for at in range(0, len(own), 5_000):
                some = own[at:at + 5_000]
                found, lengths[some] = self._joined([new[i] for i in some.tolist()], letters)
                ids.append(found)
        starts = np.empty(len(new), np.int64)
        starts[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        self.ids = np.concatenate([self.ids, *ids])
        self.starts, self.lengths = np.r_[self.starts, starts], np.r_[self.lengths, lengths]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.code) > REMEMBERED:
            self._forget()
        code, coded = self.code.__getitem__, []
        for text in texts:
            if not self.wordwise or b"<|" in text or _GAP in text:
                coded.append(None)
            else:
                words = _TAIL.sub(rb" \1", text.lower()).split()
                coded.append(np.fromiter(map(code, words), np.int64, len(words)))
        if self.code.new:
            self._learn()
        return [self._whole(text) if codes is None else self.ids[ranges(self.starts[codes], self.lengths[codes])]
                for text, codes in zip(texts, coded)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    return Encoder(path)
