"""Token ids for any tokenizer in the JSON format of the ``tokenizers`` library."""

import json
import os
from contextlib import suppress

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenization regex, and the bytes that map to themselves in a byte-level vocabulary.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes text to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE vocabularies use ``tiktoken``, which produces identical ids about six times as fast.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._byte_level = _as_byte_level_encoding(json.loads(definition))
        self._general = None

    def encode(self, text: str) -> np.ndarray:
        if self._byte_level:
            # tiktoken's regex engine fails on a million consecutive spaces; fall back to ``tokenizers``.
            with suppress(ValueError):
                return self._byte_level.encode_to_numpy(text, allowed_special="all")
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _as_byte_level_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build the equivalent ``tiktoken`` encoding, or return None if there is none.

    Requires a byte-level BPE tokenizer that does not modify its input and whose ids follow the merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None
    unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    return tiktoken.Encoding(
        "byte level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks={
            bytes(map(char_to_byte.get, token)): vocab[token]
            for token in (*char_to_byte, *merged_tokens)
        },
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )
