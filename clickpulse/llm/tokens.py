"""Token ids of whole texts, as packed little-endian unsigned 32-bit integers.

The byte-pair tokenizers used here never join characters across a space that
stands between two visible characters, so a text's ids are those of its
space-led words in a row.  Known words take their ids from a per-process
table; new ones go through the tokenizers library, many in one string.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickpulse.llm.storage import worker_state

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words remembered per worker process, about 40 bytes each.  Words beyond it
#: are encoded again in every step.  Each step looks through all of them, so that
#: many more would cost more time than they save.
REMEMBERED_WORDS = 200_000

#: Characters split into words at once; they take up to twenty times their length while they are handled.
CHARACTERS_PER_STEP = 1_000_000

#: Strings handed to the library at once; bounds the memory of its results.
STRINGS_PER_CALL = 5_000

#: Plain words handed to the library in one string.
WORDS_PER_STRING = 200

#: Letters and the marks behind them are never joined either, an apostrophe apart.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_EACH_LETTER = "".join(re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x100)))))
_MARKS = "!#$%&*,.:;?"
_WORD_START = re.compile(r"(?<=\S)(?= \S)")

#: A space beside other white space or at the end. Arrow's \\s knows fewer characters than Python's.
_WHITE = "[" + "".join(re.findall(r"\s", "".join(map(chr, range(0x3001))))) + "]"
_SPACES_TOGETHER = f"{_WHITE} | {_WHITE}| $"


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, remembering the ids of words.

    A text that spells a special token, such as ``<|endoftext|>``, gets the ids
    of these characters, so that no document can smuggle in a control token.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer, pre_tokenizers
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._words_only = Tokenizer(self._tokenizer.model)
        # What the tokenizer's own splitter makes of the space before a word.
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._space = split(" abc")[0][0].removesuffix("abc")
        if not self._space:
            self._words_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # Tokens that open a word with its space or, where spaces are dropped, close it with a suffix:
        # they tell the words of one string apart.
        suffix = self._tokenizer.model.end_of_word_suffix or ""
        self._at_edge = np.zeros(self.vocabulary_size, dtype=bool)
        self._at_edge[[number for token, number in self._tokenizer.get_vocab(with_added_tokens=False).items()
                       if (token.startswith(self._space) if self._space else token.endswith(suffix))]] = True
        self._spelling = {code: split(chr(code))[0][0] for code in range(0xc0, 0x100) if chr(code).isalpha()}
        normalizer = self._tokenizer.normalizer
        self._lower_case = bool(normalizer) and normalizer.normalize_str("A") == "a"
        self._remembered = remembered
        self._stems = pa.array([], pa.string())
        self._stem_ids = pa.array([], pa.binary())  # of " stem", in the same order

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size(with_added_tokens=True)

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Ids of each text in turn; null counts as empty."""
        start = size = 0
        for at, text in enumerate(texts):
            size += len(text or "")
            if size >= CHARACTERS_PER_STEP or at == len(texts) - 1:
                yield from self._encode_some([text or "" for text in texts[start:at + 1]])
                pa.default_memory_pool().release_unused()  # or each worker keeps its largest step's memory
                start, size = at + 1, 0

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        heads = [text.partition(" ")[0] for text in texts]
        words = pc.split_pattern(pa.array([text.partition(" ")[2] if " " in text else None for text in texts],
                                          pa.string()), " ")
        spaced = pc.match_substring_regex(pa.array(texts, pa.string()), _SPACES_TOGETHER).to_pylist()
        if any(spaced):
            # A run of white space stays with the word before it.
            parts = []
            for i, together in enumerate(spaced):
                if together:
                    heads[i], *rest = _WORD_START.split(texts[i])
                    parts.append(pa.array([[word[1:] for word in rest]], words.type))
                else:
                    parts.append(words[i:i + 1])
            words = pa.concat_arrays(parts)
        # Each different word is looked up once, and its ids are put wherever it stands.
        different = words.values.dictionary_encode()
        ids = self._encode_words(different.dictionary).take(different.indices)
        rests = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()
        return [head + rest for head, rest in zip(self._encode_strings(heads), rests)]

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Ids of " word" by word; the marks behind a word are taken apart from it."""
        marked = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]{{1,4}}$")
        stems = pc.if_else(marked, pc.utf8_rtrim(words, _MARKS), words).dictionary_encode()
        marks = pc.if_else(marked, pc.utf8_ltrim(words, _EACH_LETTER), "").dictionary_encode()

        place = pc.index_in(stems.dictionary, self._stems).fill_null(-1).to_numpy().copy()
        unknown = place < 0
        new = stems.dictionary.filter(pa.array(unknown))
        new_ids = self._encode_stems(new)
        place[unknown] = len(self._stems) + np.arange(len(new))  # behind the known ones
        stem_ids = pa.concat_arrays([self._stem_ids, new_ids]).take(pa.array(place)).take(stems.indices)
        mark_ids = pa.array(self._encode_strings(marks.dictionary.to_pylist()), pa.binary()).take(marks.indices)

        room = self._remembered - len(self._stems)
        if room > 0:
            self._stems = pa.concat_arrays([self._stems, new[:room]])
            self._stem_ids = pa.concat_arrays([self._stem_ids, new_ids[:room]])
        return pc.binary_join_element_wise(stem_ids, mark_ids, b"")

    def _encode_stems(self, stems: pa.StringArray) -> pa.BinaryArray:
        """Ids of " stem" for each stem."""
        plain = pc.match_substring_regex(stems, f"^[{_LETTERS}]+$")
        others = pc.invert(plain)
        ids = [self._encode_plain(stems.filter(plain).to_pylist()),
               pa.array(self._encode_strings([" " + stem for stem in stems.filter(others).to_pylist()]), pa.binary())]
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(others)]))
        return pa.concat_arrays(ids).take(pa.array(order))

    def _encode_plain(self, words: list[str]) -> pa.BinaryArray:
        """Ids of " word" for Latin letters, of which normalizing and splitting change no more than case and spelling."""
        if self._lower_case:
            words = [word.lower() for word in words]
        words = [word if word.isascii() else word.translate(self._spelling) for word in words]
        strings = [self._space + (self._space or " ").join(words[start:start + WORDS_PER_STRING])
                   for start in range(0, len(words), WORDS_PER_STRING)]
        ids = np.frombuffer(b"".join(self._encode_strings(strings, self._words_only)), "<u4")
        edges = np.flatnonzero(self._at_edge[ids])
        offsets = np.append(edges, len(ids)) if self._space else np.append(0, edges + 1)
        return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer((4 * offsets).astype(np.int32)),
                                                               pa.py_buffer(ids)])

    def _encode_strings(self, strings: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        packed = []
        for start in range(0, len(strings), STRINGS_PER_CALL):
            part = strings[start:start + STRINGS_PER_CALL]
            for encoding in (tokenizer or self._tokenizer).encode_batch_fast(part, add_special_tokens=False):
                ids = encoding.ids
                packed.append(struct.pack(f"<{len(ids)}I", *ids))
        return packed


def text_encoder(path: str, remembered: int = REMEMBERED_WORDS) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file; the first call says how many words it remembers."""
    encoders = worker_state().setdefault("encoders", {})
    if path not in encoders:
        encoders[path] = TextEncoder(path, remembered)
    return encoders[path]
