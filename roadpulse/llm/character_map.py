"""The normalisation rules that a SentencePiece model applies to text before tokenising it.

The `tokenizers` library can also load these rules, but it applies one rule per grapheme, which drops accents and
joiners after a replaced character. This module uses the longest match at each position, as SentencePiece does.
"""

import re
import struct
from collections.abc import Iterable

# Bit fields of a 32-bit unit in the double-array trie that stores the rules in the model file.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_WIDE_OFFSET = 0x200
_OFFSET_SHIFT = 10
_VALUE = 0x7FFFFFFF
_ROOT = 0


def _build_byte_class(values: Iterable[int]) -> bytes:
    escaped = re.escape(bytes(sorted(set(values))))
    return b"[%s]" % escaped if escaped else b"(?!)"


class CharacterMap:
    """A model's compiled rules: a UTF-8 byte trie followed by the replacement strings. `symbols` are left unchanged."""

    def __init__(self, compiled: bytes, symbols: Iterable[str] = ()):
        [trie_bytes] = struct.unpack_from("<I", compiled)
        self.units = struct.unpack_from(f"<{trie_bytes // 4}I", compiled, 4)
        self.replacements = compiled[4 + trie_bytes :]
        # Prefilter with a regex so the trie is only traversed where the next one or two bytes could start a rule.
        root_children = self._children(_ROOT)
        one_byte_pattern = _build_byte_class(
            byte
            for byte, node in root_children.items()
            if self.units[node] & _ENDS_RULE
        )
        two_byte_pattern = _build_byte_class(root_children) + _build_byte_class(
            byte for node in root_children.values() for byte in self._children(node)
        )
        symbol_pattern = b"|".join(
            re.escape(symbol.encode())
            for symbol in sorted(symbols, key=len, reverse=True)
        )
        self.candidates = re.compile(
            b"(%s)|%s|%s"
            % (symbol_pattern or b"(?!)", one_byte_pattern, two_byte_pattern)
        )

    def _base(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> _OFFSET_SHIFT << (8 if unit & _WIDE_OFFSET else 0))

    def _child(self, node: int, byte: int) -> int | None:
        child = self._base(node) ^ byte
        return child if self.units[child] & _LABEL == byte else None

    def _children(self, node: int) -> dict[int, int]:
        return {
            byte: child
            for byte in range(256)
            if (child := self._child(node, byte)) is not None
        }

    def _longest_rule(self, text: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset of the longest match at `start`. If none matches, copy one byte."""
        node = _ROOT
        longest_match = (text[start : start + 1], start + 1)
        for pos in range(start, len(text)):
            if (node := self._child(node, text[pos])) is None:
                break
            if self.units[node] & _ENDS_RULE:
                offset = self.units[self._base(node)] & _VALUE
                longest_match = (
                    self.replacements[offset : self.replacements.index(0, offset)],
                    pos + 1,
                )
        return longest_match

    def apply(self, text: str) -> str:
        source = text.encode()
        result = bytearray()
        pos = 0
        while candidate := self.candidates.search(source, pos):
            result += source[pos : candidate.start()]
            symbol = candidate[1]
            replacement, pos = (
                (symbol, candidate.end())
                if symbol
                else self._longest_rule(source, candidate.start())
            )
            result += replacement
        return (result + source[pos:]).decode()
