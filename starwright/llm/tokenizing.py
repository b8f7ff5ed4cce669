"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization pattern, and the printable bytes that map to themselves in vocabulary files.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Encodes text to the same ids as the tokenizer, without added special tokens, truncation or padding.

    Plain byte-level BPE runs on ``tiktoken``, which produces the same ids four times as fast. The engines are
    initialized lazily so that an encoder can be serialized and sent to tasks.

    A special token in the text is encoded as that token, or as ordinary text if ``specials_as_text`` is set.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False) -> None:
        self._definition = tokenizer_json
        self._specials_as_text = specials_as_text
        config = json.loads(tokenizer_json)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = (
            _ranks(config["model"]["vocab"], self._added)
            if _is_plain_byte_level(config)
            else None
        )
        self.highest_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for the full text."""
        if self._ranks:
            allowed_special = set() if self._specials_as_text else "all"
            try:
                return self._fast_engine.encode_to_numpy(
                    text, allowed_special=allowed_special, disallowed_special=()
                )
            except ValueError:
                # tiktoken's regex engine fails on whitespace runs of about a million characters, so fall back.
                pass
        return np.array(
            self._general_engine.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _fast_engine(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    @cached_property
    def _general_engine(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether token ids depend only on standard pre-tokenization and the merges, and increase in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        config["normalizer"] is None
        and (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["special"]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
    if not is_plain:
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merge_ids == sorted(set(merge_ids)) and len(regular_tokens) == 256 + len(
        merge_ids
    )


def _ranks(vocab: dict[str, int], added_tokens: dict[str, int]) -> dict[bytes, int]:
    non_printable_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in vocab.keys() - added_tokens
    }
