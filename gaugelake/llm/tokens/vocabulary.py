"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

from gaugelake.llm.common import arrays
from gaugelake.llm.common.texts import Texts

_DEFAULT_FILE = "byte_bpe_50k.json"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_MATCHING_FLAGS = "lstrip", "rstrip", "single_word"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, their merge rules, and special tokens that are matched verbatim."""

    tokens: list[bytes]
    merge_ranks: dict[tuple[int, int], int]
    made_by: dict[int, tuple[int, int, int]]
    special: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a local file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Its settings for truncation and padding are not used.
        """
        file_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        )
        config = json.loads(file_path.read_text("utf-8"))
        _validate_byte_level_bpe(config)
        token_to_id = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_tokens = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        id_to_token = {
            token_id: content for content, token_id in special_tokens.items()
        }
        for token, token_id in token_to_id.items():
            if token_id not in id_to_token:
                id_to_token[token_id] = bytes(map(byte_decoder.__getitem__, token))
        merge_by_id = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merge_by_id[token_to_id[left + right]] = (
                rank,
                token_to_id[left],
                token_to_id[right],
            )
        if len(merge_by_id) < len(config["model"]["merges"]):
            raise ValueError("each token must be made by a single merge")
        ranks = {(left, right): rank for rank, left, right in merge_by_id.values()}
        return cls(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            ranks,
            merge_by_id,
            special_tokens,
        )

    @cached_property
    def ids(self) -> dict[bytes, int]:
        """Token-to-id mapping for single bytes and for tokens reachable through BPE merges."""
        token_to_id = {
            token: token_id
            for token_id, token in enumerate(self.tokens)
            if len(token) == 1
        }
        for token_id, (rank, left, right) in self.made_by.items():
            parts_reachable = (
                self.tokens[left] in token_to_id and self.tokens[right] in token_to_id
            )
            if parts_reachable and self.stay_apart(left, right, rank):
                token_to_id[self.tokens[token_id]] = token_id
        return token_to_id

    def stay_apart(self, left: int, right: int, rank_limit: int | None = None) -> bool:
        """Return True if no merge (ranked below ``rank_limit``, if set) crosses the token boundary.

        Undoes the merges that produced both tokens, latest first. At each step, the pair at the
        boundary must not have priority over the merge just undone. Ties go to the leftmost merge.
        """
        no_merge_rank = len(self.merge_ranks)
        rank_limit = no_merge_rank if rank_limit is None else rank_limit
        single_byte_sentinel = -1, 0, 0
        while self.merge_ranks.get((left, right), no_merge_rank) >= rank_limit:
            left_rank, _, left_suffix = self.made_by.get(left, single_byte_sentinel)
            right_rank, right_prefix, _ = self.made_by.get(right, single_byte_sentinel)
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        is_known = (ids >= 0) & (ids < len(self.tokens))
        token_bytes = Texts.of(
            self._spellings.take(np.where(is_known, ids, len(self.tokens)))
        )
        text_bytes = Texts(token_bytes.data, token_bytes.bounds[offsets]).to_arrow()
        return [
            content.decode(errors="replace")
            for content in arrays.to_python_list(text_bytes)
        ]

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.large_binary())


def _build_byte_decoder() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 bytes are stored as is, the rest from U+0100 up."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, _UNSUPPORTED_OPTIONS))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag] for token in config["added_tokens"] for flag in _MATCHING_FLAGS
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE, without a normalizer, is supported"
        )
