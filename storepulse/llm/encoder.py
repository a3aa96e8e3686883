"""Encode batches of text with the ``tokenizers`` library.

Most tokenization time is spent on repeated words. If the tokenizer definition shows that words are
encoded independently, token IDs are cached per word and only cache misses are tokenized.
"""

import codecs
import json
import os
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from storepulse.llm.batches import to_text_buffer
from storepulse.llm.word_memory import WordCache

# Words end at whitespace, or where one of these punctuation marks follows a letter.
STOPS = ".,;:!?#$%&*"

# Normalizers that never operate across word boundaries.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Initial pre-tokenizer steps that drop whitespace and split at every word boundary.
WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# Words of Latin-1 and Cyrillic letters. The steps above never split them and change only case.
SIMPLE_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"

MEMORY_BYTES = 80 * 2**20

IDS = pa.list_(pa.int32())


class Encoder:
    """Encode texts as token IDs terminated by ``end_id``, caching words across calls."""

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id
        config = json.loads(definition)
        self.is_wordwise = supports_per_word_encoding(config)
        self._folds_case = {"type": "Lowercase"} in _get_stage_steps(
            config, "normalizer"
        )
        self._spells_bytes = len(_get_stage_steps(config, "pre_tokenizer")) > 1
        # Each Spark task gets one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self.is_wordwise:
            self._memory = WordCache(MEMORY_BYTES, self._tokenize_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. ``texts`` must not contain nulls."""
        if self.is_wordwise:
            words, first_word_indices = _split_words(texts)
            ids, word_offsets = self._memory.look_up(words)
            offsets = word_offsets[first_word_indices].astype(np.int32)
        else:
            ids_by_text = self._tokenize(texts)
            ids = ids_by_text.values.to_numpy()
            offsets = ids_by_text.offsets.to_numpy()
        terminated_ids = np.insert(ids, offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), terminated_ids
        )

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        words = pc.ascii_trim_whitespace(words)
        is_simple = np.asarray(pc.match_substring_regex(words, SIMPLE_WORD))
        simple_words = words.filter(is_simple)
        other_words = words.filter(~is_simple)
        ids = pa.concat_arrays(
            [self._tokenize(other_words), self._tokenize_simple(simple_words)]
        )
        return ids.take(np.argsort(np.argsort(is_simple, kind="stable"), kind="stable"))

    def _tokenize_simple(self, words: pa.Array) -> pa.ListArray:
        """Tokenize simple words directly with the model, in a third of the full pipeline's time."""
        text = " ".join(np.asarray(pc.utf8_lower(words) if self._folds_case else words))
        if self._spells_bytes:
            text, _ = codecs.charmap_decode(
                text.encode(), "strict", _byte_level_alphabet()
            )
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, text.split()):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array((encode([text])[0].ids for text in np.asarray(texts)), IDS)


def supports_per_word_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""

    def is_safe_added_token(token: dict) -> bool:
        """Check that an added token cannot be split or mistaken for an alphabetic word."""
        text = token["content"]
        return not (text.isalpha() or any(c.isspace() or c in STOPS for c in text))

    pre_tokenizers = _get_stage_steps(definition, "pre_tokenizer")
    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in _get_stage_steps(definition, "normalizer")
        )
        and any(step in WORD_SPLITTERS for step in pre_tokenizers[:1])
        and len(pre_tokenizers) <= 2
        and all(
            s["type"] == "ByteLevel" and not s["add_prefix_space"]
            for s in pre_tokenizers[1:]
        )
        and all(map(is_safe_added_token, definition.get("added_tokens", [])))
        and not definition["model"].get("dropout")
    )


def _get_stage_steps(definition: dict, stage: str) -> list[dict]:
    step = definition.get(stage)
    return step.get(f"{stage.replace('_', '')}s", [step]) if step else []


@cache
def _byte_level_alphabet() -> str:
    """Return the byte-to-character table of a byte-level vocabulary, leaving spaces unchanged.

    Printable bytes map to their Latin-1 characters. The rest map, in order, to the alphabet's
    characters above code point 255.
    """
    alphabet = set(ByteLevel.alphabet())
    extra_chars = iter(sorted(char for char in alphabet if ord(char) > 255))
    charmap = [
        char if char in alphabet else next(extra_chars) for char in map(chr, range(256))
    ]
    charmap[ord(" ")] = " "
    return "".join(charmap)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of the words in ``texts`` and the index of each text's first word.

    Splits before whitespace, and before any of ``STOPS`` that follows a Latin-1 or Cyrillic letter.
    """
    data, offsets = to_text_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = (data == ord(" ")) | (data - ord("\t") < 5)
    candidates = np.flatnonzero(data[2:] - ord("!") < 32) + 2
    punct_indices = candidates[np.isin(data[candidates], list(STOPS.encode()))]
    lead_byte = data[punct_indices - 2]
    last_byte = data[punct_indices - 1]
    is_accented = (lead_byte == 0xC3) & ((last_byte | 0x20) != "÷".encode()[1])
    is_boundary[punct_indices] = (
        ((last_byte | 0x20) - ord("a") < 26) | is_accented | ((lead_byte | 1) == 0xD1)
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)
