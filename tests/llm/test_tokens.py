import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import tokens
from orderloom.llm.tokens import Encoder, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\r\x1c\x85\u00a0\u1680\u2003\u3000\u0301'sΣİ1.é語",
    "'ll",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
    | st.text(),
    min_size=1,
)


@cache
def both(name: str, prefix_space: bool) -> tuple[Encoder, Tokenizer]:
    config = json.loads(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@pytest.mark.parametrize(
    "name, prefix_space",
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
@given(texts=TEXTS)
@example(texts=["", "\n\n", "word"])
@settings(max_examples=300, deadline=None)
def test_cached_encoding_matches_reference_tokenizer(name, prefix_space, texts):
    encoder, tokenizer = both(name, prefix_space)
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_full_cache_does_not_change_token_ids(monkeypatch):
    for name, size in {
        "_CACHE_SLOTS": 16,
        "_CACHED_IDS": 40,
        "BATCH_BYTES": 30,
    }.items():
        monkeypatch.setattr(tokens, name, size)
    encoder, tokenizer = both.__wrapped__("byte_bpe_50k.json", False)
    for n_words in (3, 9, 200, 9, 20):
        text = " ".join(f"word{i}" for i in range(n_words))
        assert encoder.encode(pa.array([text]), 7)[0].tolist() == [
            *tokenizer.encode(text).ids,
            7,
        ]
