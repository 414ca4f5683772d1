"""Texts encoded word by word have the ids that the tokenizer gives the whole text.

The texts are made up to hold every kind of boundary between letters, marks and white space.
"""

import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellscope.llm.tokens import encoder

PIECES = ["word", "Word", "it's", "x'll.", "'s,", "end.", "a!!", "b.c,", "é", "É.", "é", "́", "̸", "7", "3.5%", "_", "a_",
          "'", '"', ",", "=", "…", "<|endoftext|>", "<|startoftext|>.", "漢字", "漢。", "\U0001f642", " ", "  ", "\n", "\t",
          "\r\n", " ", " ", "\x85", "\x1c", "\x0b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=4))
    @example(["", "a,, b", "word' 's."])
    def check(texts):
        runs = list(encoder(path).slices(pa.array(texts, pa.string()), 2))
        assert [ids[a:b].tolist() for _, _, ids, starts in runs for a, b in zip(starts[:-1], starts[1:], strict=True)] == [
            plain.encode(t, add_special_tokens=False).ids + [2] for t in texts]

    check()
