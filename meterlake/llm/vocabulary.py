"""A byte-pair encoding (BPE) vocabulary with end-of-word markers, read from a `tokenizers` file."""

import heapq
import json
import os
from pathlib import Path

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Below this code point, text is already NFC and all Unicode versions agree on case and category.
END_OF_LATIN = "\u0250"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping used by byte-level BPE.

    Printable bytes other than space map to themselves, and the rest to code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


class Vocabulary:
    """Tokens, merges and pre-tokenizer for a lowercasing byte-level BPE with end-of-word markers."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        self.word_end = model.get("end_of_word_suffix")
        if (
            not self.word_end
            or (config["normalizer"] or {}).get("normalizers") != NORMALIZERS
        ):
            raise ValueError(
                "expected a lower-casing BPE vocabulary with an end-of-word suffix"
            )

        token_to_id = model["vocab"]
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self.specials).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self._inner_bytes = [token_to_id[char] for char in byte_alphabet()]
        self._last_bytes = [
            token_to_id[char + self.word_end] for char in byte_alphabet()
        ]
        self._merges = {
            (token_to_id[left], token_to_id[right]): (rank, token_to_id[left + right])
            for rank, (left, right) in enumerate(model["merges"])
        }

        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._latin_words = regex.compile(pattern).findall
        # Whitespace only separates words, so there is no need to collapse it.
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into normalized words and special tokens."""
        for special_token in self.specials:
            if special_token in text:
                words_by_part = [self.words(part) for part in text.split(special_token)]
                return [
                    word for words in words_by_part for word in (special_token, *words)
                ][1:]
        if text.isascii() or max(text) < END_OF_LATIN:
            return self._latin_words(text.lower())
        normalized_text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized_text)]

    def merge(self, word: str) -> list[int]:
        """Encode a word as token ids by applying BPE merges until none remain.

        The lowest-rank pair is merged first, with ties broken left to right. A heap of candidate
        pairs over a linked list keeps this O(n log n) in the word length.
        """
        if word in self.specials:
            return [self.specials[word]]
        word_bytes, merges = word.encode(), self._merges
        # The trailing None sentinel also acts as the first token's left neighbour (index -1).
        token_ids = [
            *[self._inner_bytes[byte] for byte in word_bytes[:-1]],
            self._last_bytes[word_bytes[-1]],
            None,
        ]
        prev_pos = list(range(-1, len(word_bytes)))
        next_pos = list(range(1, len(word_bytes) + 1))
        pairs = enumerate(zip(token_ids, token_ids[1:]))
        heap = sorted([(merges[pair], pos) for pos, pair in pairs if pair in merges])
        while heap:
            merge, pos = heapq.heappop(heap)
            second_pos = next_pos[pos]
            if merges.get((token_ids[pos], token_ids[second_pos])) is not merge:
                continue
            left_pos = prev_pos[pos]
            merged_id = merge[1]
            right_pos = next_pos[second_pos]
            token_ids[pos], token_ids[second_pos] = merged_id, None
            next_pos[pos], prev_pos[right_pos] = right_pos, pos
            if merge := merges.get((token_ids[left_pos], merged_id)):
                heapq.heappush(heap, (merge, left_pos))
            if merge := merges.get((merged_id, token_ids[right_pos])):
                heapq.heappush(heap, (merge, pos))
        return [token_id for token_id in token_ids if token_id is not None]
