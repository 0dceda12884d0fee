"""Fast encoding of texts, for operators that need token counts or ids of every text."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken
from pyspark import Broadcast

from caseflow.llm.bpe import WORD_PATTERN, BpeTables, printable_bytes


class TextEncoder:
    """Token ids of texts by a compiled encoder; texts that it can't divide into words take :class:`BpeTables`."""

    def __init__(self, definition: str):
        spec, as_byte = json.loads(definition), printable_bytes()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.definition = definition
        self.compiled = tiktoken.Encoding("bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @functools.cached_property
    def tables(self) -> BpeTables:
        return BpeTables(self.definition)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.compiled.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # millions of separators in a row
            return np.frombuffer(self.tables.encode(text), np.uint32)


def encoder_of(shared: Broadcast) -> TextEncoder:
    """The encoder of a broadcast ``{"definition": ...}``, built once per worker process."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    return shared.value["encoder"]
