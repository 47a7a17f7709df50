"""Token ids of whole texts by a public tokenizer file, fast where texts repeat words."""

from __future__ import annotations

import json
import os
import struct


class WordTokenizer:
    """Ids of a text as little-endian unsigned 32-bit numbers.

    Some tokenizers drop white space and never look across it.  With these a
    text's ids are the ids of its words one after the other, so each word is
    encoded once and then looked up.  Any other tokenizer encodes each text.
    ``definition`` is the content of a ``tokenizers`` JSON file.
    """

    #: Words, and as many parts of words, whose ids are remembered before older ones are forgotten.
    remembered = 400_000

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(definition)
        self._pieces: dict[str, bytes] = {}
        self._older_pieces: dict[str, bytes] = {}
        parts = json.loads(definition)
        steps = (parts.get("normalizer") or {}).get("normalizers", [])
        splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        pattern = (splits[0].get("pattern") or {}).get("Regex", "")
        self.by_word = ({s["type"] for s in steps} <= {"NFC", "Lowercase", "Replace"}
                        and all(s["pattern"] == {"Regex": "\\s+"} for s in steps if s["type"] == "Replace")
                        and splits[0].get("type") == "Split" and splits[0].get("invert") is True
                        and splits[0].get("behavior") == "Removed" and "[^\\s" in pattern
                        and [s["type"] for s in splits[1:]] == ["ByteLevel"])
        if self.by_word:
            import regex

            self._lower = any(s["type"] == "Lowercase" for s in steps)
            self._pattern = regex.compile(pattern)
            self._special = [t["content"].encode() for t in parts.get("added_tokens", [])]
            self._words: dict[bytes, bytes] = {}
            self._older_words: dict[bytes, bytes] = {}

    def ids(self, text: bytes) -> bytes:
        if not self.by_word:
            return self.special(text.decode("utf-8"))
        words = text.split()
        try:
            return b"".join(map(self._words.__getitem__, words))
        except KeyError:
            new = set(words).difference(self._words)
            if len(self._words) > self.remembered:  # words in use move on, the rest is forgotten next time
                self._words, self._older_words, new = {}, self._words, set(words)
            self._words.update((w, self._older_words[w]) for w in new if w in self._older_words)
            self._learn(new.difference(self._words), [s for s in self._special if s in text])
            return b"".join(map(self._words.__getitem__, words))

    def merged(self, piece: str) -> list[int]:
        """The ids of one piece of a word, in the characters that the vocabulary uses."""
        return [t.id for t in self._whole.model.tokenize(piece)]

    def _piece(self, piece: str) -> bytes:
        if (known := self._pieces.get(piece)) is None:
            if len(self._pieces) > self.remembered:
                self._pieces, self._older_pieces = {}, self._pieces
            if (known := self._older_pieces.get(piece)) is None:
                known = packed(self.merged(piece))
            self._pieces[piece] = known
        return known

    def special(self, text: str) -> bytes:
        """The ids of a text that may hold added tokens."""
        return packed(self._whole.encode(text, add_special_tokens=False).ids)

    def _apart(self, text: str) -> bytes:
        """The ids of a text that holds no added token."""
        text = self._whole.normalizer.normalize_str(text) if self._whole.normalizer else text
        return b"".join(self._piece(p) for p, _ in self._whole.pre_tokenizer.pre_tokenize_str(text))

    def _learn(self, words: set[bytes], special: list[bytes]) -> None:
        """Remember the ids of new words; ``special`` are the added tokens that some of them may hold."""
        rest = []
        for word in words:
            text = word.decode("utf-8")
            if special and any(s in word for s in special):
                self._words[word] = self.special(text)
            elif text.isascii() and text.isprintable():
                text = text.lower() if self._lower else text
                self._words[word] = b"".join(map(self._piece, self._pattern.findall(text)))
            elif text.split() != [text]:  # white space beyond ASCII would be taken for the end of a word below
                self._words[word] = self._apart(text)
            else:
                rest.append((word, text))
        if not rest:
            return
        normal = self._whole.normalizer.normalize_str("\n".join(t for _, t in rest)).split(" ")
        pieces = iter([*self._whole.pre_tokenizer.pre_tokenize_str(" ".join(normal)), ("", (1 << 62, 0))])
        piece, end = next(pieces), 0
        for (word, _), text in zip(rest, normal, strict=True):
            end += len(text) + 1
            own = []
            while piece[1][0] < end:
                own.append(self._piece(piece[0]))
                piece = next(pieces)
            self._words[word] = b"".join(own)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_LOADED: dict[str, WordTokenizer] = {}


def loaded(definition: str) -> WordTokenizer:
    """This worker's tokenizer for a definition, made once."""
    if definition not in _LOADED:
        _LOADED[definition] = WordTokenizer(definition)
    return _LOADED[definition]
